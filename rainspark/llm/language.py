"""Identify the languages of each document and their proportions.

A document is modelled as a mixture: each word is drawn from one language, with a likelihood given
by its byte n-grams. Expectation-maximisation estimates the mixture weights, and a language is
selected only if it improves the log-likelihood by more than a penalty (based on Lui, Lau and
Baldwin, "Automatic Detection and Language Identification of Multilingual Documents").
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from rainspark.llm.batches import (
    GOLDEN_GAMMA,
    slice_by_size,
    get_byte_buffers,
    split_words,
    make_text_udf,
    iter_text_slices,
)
from rainspark.llm.steps import text_or_empty

UNDETERMINED_LANGUAGE = "und"
# These two limits bound the size of the broadcast model, which takes 1 MiB per language.
MAX_LANGUAGES = 256
_HASH_BUCKET_BITS = 18

_NGRAM_ORDERS = 4
_SLICE_BYTES = 8 << 20
# Fraction of each language's probability mass that is spread uniformly over all n-grams.
_SMOOTHING = 0.01
# Floor on relative likelihood, which limits how much one word can penalize a language.
_MIN_LIKELIHOOD = 1e-4
_CONVERGENCE_TOLERANCE = 1e-3
_RESULT_TYPE = pa.struct(
    {
        "lang": pa.string(),
        "share": pa.float64(),
        "words": pa.int64(),
        "mixture": pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()})),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed n-grams, with one column for each of the `languages`.

    Each additional language must improve the log-likelihood by `penalty` nats per word, plus the
    log of the word count, which prevents a single word from splitting a short text.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    penalty: float = 0.05

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return each text's primary `lang`, its `share`, the `words` count and the `mixture`."""
        words, indices, offsets = split_words(texts)
        normalized, has_letter = _normalize_words(words)
        likelihoods = (
            self._likelihoods(normalized) if self.languages and len(words) else None
        )
        results = []
        for start, stop in pairwise(offsets):
            word_ids = indices[start:stop][has_letter[indices[start:stop]]]
            if likelihoods is None or not len(word_ids):
                results.append((UNDETERMINED_LANGUAGE, 0.0, len(word_ids), []))
                continue
            min_gain = self.penalty * len(word_ids) + math.log(len(word_ids) + 1)
            selected = select_mixture(likelihoods.take(word_ids, axis=0), min_gain)
            mixture = [(self.languages[column], weight) for column, weight in selected]
            results.append((*mixture[0], len(word_ids), mixture))
        return pa.array(results, _RESULT_TYPE)

    def _likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return each word's likelihood per language, relative to its most likely language."""
        scores = np.zeros((len(self.languages), len(words)))
        for word_ids, buckets in _iter_hashed_ngrams(words):
            for score, log_probs in zip(scores, self.log_probabilities.T, strict=True):
                score += np.bincount(word_ids, log_probs[buckets], len(words))
        # N-grams of different orders overlap, so average over the orders to avoid overcounting.
        relative = np.exp((scores - scores.max(axis=0)) / _NGRAM_ORDERS)
        return np.ascontiguousarray(relative.clip(min=_MIN_LIKELIHOOD).T)


def estimate_mixture_weights(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit one mixture weight per column by EM; return the weights and their log-likelihood."""
    weights = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    while True:
        marginals = likelihoods @ weights
        multipliers = (1 / marginals) @ likelihoods / len(marginals)
        # The log of the largest multiplier bounds the remaining log-likelihood gain per row.
        if multipliers.max() <= 1 + _CONVERGENCE_TOLERANCE:
            return weights * multipliers, float(np.log(marginals).sum())
        weights *= multipliers


def select_mixture(likelihoods: np.ndarray, min_gain: float) -> list[tuple[int, float]]:
    """Greedily select columns that improve the log-likelihood by more than `min_gain`.

    Columns are tried in descending order of their weight in the full mixture, stopping once even
    the full mixture would not gain enough. Returns (column, weight) pairs, largest weight first.
    """
    full_weights, max_loglik = estimate_mixture_weights(likelihoods)
    first, *candidates = np.argsort(-full_weights, kind="stable").tolist()
    selected = [first]
    weights = np.ones(1)
    loglik = np.log(likelihoods[:, first]).sum()
    for column in candidates:
        if max_loglik - loglik <= min_gain:
            break
        new_weights, new_loglik = estimate_mixture_weights(
            likelihoods[:, [*selected, column]]
        )
        if new_loglik - loglik > min_gain:
            selected = [*selected, column]
            weights = new_weights
            loglik = new_loglik
    return sorted(
        zip(selected, weights.clip(max=1).tolist(), strict=True), key=lambda x: -x[1]
    )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train an n-gram model on all rows with non-null `text` and `lang`, including duplicates.

    A language is included only if at least one of its words contains a letter. Empty input
    produces a model with no languages.
    """
    labelled = docs.select(col("lang").cast("string"), "text").dropna()
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, slot long, count double"
    )
    totals = (
        partial_counts.groupBy("lang", "slot")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages = sorted(totals["lang"].unique().to_pylist())
    columns = pc.index_in(totals["lang"], pa.array(languages, totals["lang"].type))
    counts = np.zeros((2**_HASH_BUCKET_BITS, len(languages)), np.float32, order="F")
    counts[totals["slot"].to_numpy(), columns.to_numpy()] = totals["count"].to_numpy()
    smoothed = (1 - _SMOOTHING) * counts / counts.sum(axis=0) + _SMOOTHING / len(counts)
    return LanguageModel(tuple(languages), np.log(smoothed))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `language`, the struct returned by `LanguageModel.identify` for `text`.

    Only the `text` column is used. The result is `und` with a share of 0 if the text has no
    letters or the model has no languages. Ties go to the language that sorts first.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    identify_udf = make_text_udf(
        lambda texts: broadcast_model.value.identify(texts), _RESULT_TYPE, _SLICE_BYTES
    )
    return docs.withColumn("language", identify_udf(text_or_empty()))


def filter_by_language_share(
    docs: DataFrame, model: LanguageModel, min_share: float = 0.5
) -> DataFrame:
    """Keep rows whose primary language accounts for at least `min_share` of the words.

    If the model has no languages, only texts without letters are dropped.
    """
    identified = identify_languages(
        docs.select("text", struct("*").alias("row")), model
    )
    meets_min_share = (
        col("language.share") >= min_share if model.languages else lit(True)
    )
    return identified.where((col("language.words") > 0) & meets_min_share).select(
        "row.*"
    )


def _normalize_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return each word's letters, lowercased and space-padded, and a mask of words with letters."""
    words = words.cast(pa.string())
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(words), " ", "")
    is_alpha = pc.utf8_is_alpha(words)
    needs_cleaning = pc.invert(is_alpha)
    cleaned = pc.replace_substring_regex(
        padded.filter(needs_cleaning), r"[^\pL\pM]+", " "
    )
    has_letter = pc.replace_with_mask(
        is_alpha, needs_cleaning, pc.match_substring_regex(cleaned, r"\pL")
    )
    return pc.replace_with_mask(padded, needs_cleaning, cleaned), has_letter.to_numpy(
        zero_copy_only=False
    )


def _iter_hashed_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the words' byte n-grams in batches of (word indices, hash buckets)."""
    for row_slice in slice_by_size(pc.binary_length(words), 1 << 19):
        data, offsets = get_byte_buffers(words[row_slice])
        word_ids = np.repeat(
            np.arange(row_slice.start, row_slice.stop), np.diff(offsets)
        )
        ngrams = np.ones(len(data) + 1, np.uint64)
        for shift in range(_NGRAM_ORDERS):
            ngrams = ngrams[:-1] << 8 | data[shift:]
            within_word = word_ids[: len(ngrams)] == word_ids[shift:]
            buckets = ngrams[within_word] * GOLDEN_GAMMA >> (64 - _HASH_BUCKET_BITS)
            yield word_ids[shift:][within_word], buckets.view(np.int64)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count hashed n-grams per language within one partition."""
    counts: defaultdict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(2**_HASH_BUCKET_BITS)
    )
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for words, indices, _ in map(
                split_words, iter_text_slices([texts], _SLICE_BYTES)
            ):
                normalized, has_letter = _normalize_words(words)
                word_counts = np.bincount(
                    indices, minlength=len(words)
                ) * has_letter.astype(float)
                for word_ids, buckets in _iter_hashed_ngrams(normalized):
                    counts[lang] += np.bincount(
                        buckets, word_counts[word_ids], 2**_HASH_BUCKET_BITS
                    )
    for lang, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        columns = {
            "lang": pa.repeat(lang, len(buckets)),
            "slot": buckets,
            "count": bucket_counts[buckets],
        }
        yield pa.record_batch(columns)
