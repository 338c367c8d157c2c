"""Score text toxicity with ordinal regression on word and word-stem features."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, sqrt

from rainspark.llm.batches import (
    slice_by_size,
    counts_to_offsets,
    split_words,
    make_text_udf,
)
from rainspark.llm.ordinal import fit_ordinal, level_probabilities
from rainspark.llm.steps import bounded_sample, store, text_or_empty
from rainspark.session import scratch_scope

MAX_GRADES = 32

_STEM_LENGTH = 4
# Centre the length feature on a typical value so its weight is not confounded with the thresholds.
_TYPICAL_WORD_COUNT = 400
_SLICE_BYTES = 4 << 20
_SPARSE_FEATURES_TYPE = pa.list_(
    pa.struct({"column": pa.int32(), "value": pa.float32()})
)
_RESULT_TYPE = pa.struct(
    {
        "severity": pa.float64(),
        "grade": pa.int64(),
        "probabilities": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """An ordinal model with weights for `terms` and text length, and thresholds between `grades`."""

    terms: tuple[str, ...]
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's expected `severity`, median `grade` and per-grade probabilities."""
        rows, columns, values = _features(texts, self.terms)
        scores = np.bincount(rows, values * self.weights[columns], len(texts))
        probs = level_probabilities(scores, self.thresholds)
        medians = self.grades[np.searchsorted(self.thresholds, scores)]
        fields = [
            pa.array(probs @ self.grades),
            pa.array(medians),
            pa.array(probs.tolist()),
        ]
        return pa.StructArray.from_arrays(fields, fields=list(_RESULT_TYPE))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade: str = "toxic",
    max_rows: int = 50_000,
    max_terms: int = 1024,
    l1_penalty: float = 0.3,
) -> ToxicityModel:
    """Train a model to predict the integer column `grade` of `labels` from text joined on `doc_id`.

    Training uses at most `max_rows` labelled documents, sampled by a hash of their ids. Spark
    selects the `max_terms` terms most associated with the grade, and only their counts are
    collected to the driver. L1 regularization of strength `l1_penalty` then drops terms that merely
    co-occur with the predictive ones.

    Null ids and grades are ignored. Texts are deduplicated, keeping the highest grade of each.
    If there are no labels, the model predicts grade 0 for every text.
    """
    doc_grades = labels.select(
        "doc_id", col(grade).cast("long").alias("grade")
    ).dropna()
    doc_grades = doc_grades.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    sampled = bounded_sample(doc_grades, col("doc_id"), doc_grades.count(), max_rows)
    labelled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    with scratch_scope(docs.sparkSession):
        examples = store(
            labelled_docs.groupBy("text").agg(F.max("grade").alias("grade")), "examples"
        )
        num_examples, mean_grade = examples.agg(count("*"), avg("grade")).first()
        if not num_examples:
            return ToxicityModel((), np.zeros(1), np.zeros(1, np.int64), np.zeros(0))
        terms = _select_top_terms(examples, num_examples, mean_grade, max_terms)
        features_udf = make_text_udf(
            lambda texts: _extract_sparse_features(texts, terms),
            _SPARSE_FEATURES_TYPE,
            _SLICE_BYTES,
        )
        table = examples.select(
            "grade", features_udf(col("text")).alias("cells")
        ).toArrow()

    grades, levels = np.unique(table["grade"].to_numpy(), return_inverse=True)
    if len(grades) > MAX_GRADES:
        raise ValueError(f"{grade} has more than {MAX_GRADES} values")
    features = table["cells"].combine_chunks()
    columns, values = (field.to_numpy() for field in features.flatten().flatten())
    rows = features.value_parent_indices().to_numpy()
    weights, thresholds = fit_ordinal(
        rows, columns, values, levels, len(terms) + 1, l1_penalty
    )
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        tuple(terms[n] for n in nonzero), weights[[*nonzero, -1]], grades, thresholds
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `toxicity`, the struct that `ToxicityModel.predict` returns for `text`.

    Rows are scored independently. An empty text is scored as a text with no known terms.
    """
    predict_udf = make_text_udf(model.predict, _RESULT_TYPE, _SLICE_BYTES)
    return docs.withColumn("toxicity", predict_udf(text_or_empty()))


def _iter_term_occurrences(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the vocabulary and each occurrence's term and row indices, for words and then stems.

    A word is a lowercased run of letters and digits. Its stem is its first `_STEM_LENGTH`
    characters plus a hyphen, which lets inflected forms share a weight.
    """
    chunks, indices, offsets = split_words(texts)
    parts = pc.split_pattern_regex(
        pc.utf8_lower(chunks.cast(pa.string())), r"[^\pL\pM\pN]+"
    )
    is_nonempty = pc.not_equal(parts.values, "")
    words = parts.values.filter(is_nonempty).dictionary_encode()
    word_offsets = counts_to_offsets(is_nonempty.to_numpy(zero_copy_only=False))[
        parts.offsets.to_numpy()
    ]
    occurrences = pa.ListArray.from_arrays(
        word_offsets.astype(np.int32), words.indices
    ).take(indices)
    rows = np.repeat(
        np.arange(len(texts)), np.diff(occurrences.offsets.to_numpy()[offsets])
    )
    word_ids = occurrences.values.to_numpy()
    yield words.dictionary, word_ids, rows

    prefixes = pc.utf8_slice_codeunits(words.dictionary, 0, _STEM_LENGTH)
    stems = pc.binary_join_element_wise(prefixes, "-", "").dictionary_encode()
    yield stems.dictionary, stems.indices.to_numpy()[word_ids], rows


def _features(
    texts: pa.Array, terms: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document-term matrix of ln(1 + count) in COO format: rows, columns and values.

    An extra last column holds the log text length, since longer texts contain terms by chance.
    """
    known_terms = pa.array(terms, pa.string())
    coords = [np.arange(len(texts)) << 32 | len(terms)]
    for vocab, term_ids, rows in _iter_term_occurrences(texts):
        columns = pc.index_in(vocab, known_terms).fill_null(-1).to_numpy()[term_ids]
        coords.append(rows[columns >= 0] << 32 | columns[columns >= 0])
    coords, counts = np.unique(np.concatenate(coords), return_counts=True)
    columns = coords.astype(np.int32)
    values = np.log1p(counts, dtype=np.float32)
    word_counts = np.bincount(rows, minlength=len(texts))
    values[columns == len(terms)] = np.log((1 + word_counts) / _TYPICAL_WORD_COUNT)
    return coords >> 32, columns, values


def _extract_sparse_features(texts: pa.Array, terms: tuple[str, ...]) -> pa.Array:
    rows, columns, values = _features(texts, terms)
    entries = pa.StructArray.from_arrays(
        [columns, values], fields=list(_SPARSE_FEATURES_TYPE.value_type)
    )
    offsets = counts_to_offsets(np.bincount(rows, minlength=len(texts)))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)


def _select_top_terms(
    examples: DataFrame, num_examples: int, mean_grade: float, max_terms: int
) -> tuple[str, ...]:
    """Select the terms whose presence has the strongest Cochran-Armitage trend across grades."""

    def compute_term_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]), _SLICE_BYTES
            ):
                residuals = batch["grade"][row_slice].to_numpy() - mean_grade
                for terms, term_ids, rows in _iter_term_occurrences(
                    batch["text"][row_slice]
                ):
                    doc_term_pairs = pd.unique(rows << 32 | term_ids)
                    pair_term_ids = doc_term_pairs.astype(np.int32)
                    residual_sums = np.bincount(
                        pair_term_ids, residuals[doc_term_pairs >> 32]
                    ).astype(float)
                    yield pa.record_batch(
                        {
                            "term": terms,
                            "n": np.bincount(pair_term_ids),
                            "excess": residual_sums,
                        }
                    )

    partial_stats = examples.mapInArrow(
        compute_term_stats, "term string, n long, excess double"
    )
    term_stats = partial_stats.groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("excess").alias("excess")
    )
    trend = F.round(F.abs("excess") / sqrt(col("n") * (1 - col("n") / num_examples)), 9)
    ranked = term_stats.where(col("n").between(2, num_examples - 1)).orderBy(
        trend.desc(), "term"
    )
    return tuple(row["term"] for row in ranked.take(max_terms))
