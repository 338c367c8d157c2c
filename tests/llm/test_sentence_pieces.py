import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from rainspark.llm import sentence_pieces
from rainspark.llm.queries import SENTENCEPIECE_BPE_FILE, sentencepiece_dropout
from rainspark.llm.sentence_pieces import (
    SPACE_SYMBOL,
    SentencePieceModel,
    decode_ids,
    encode_texts,
)
from rainspark.llm.tokens import get_tokenizer_path
from rainspark.session import create_local_dataframe
from rainspark.sources.tables import load_table
from tests.support import records, values

FRAGMENTS = [
    *" \n=aé雨☔",
    SPACE_SYMBOL,
    "the",
    "ing",
    "<s>",
    "<0x41>",
    " " * 30,
    "=" * 70,
    "thing" * 12,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=4
)


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(SENTENCEPIECE_BPE_FILE)


@pytest.fixture(scope="module")
def model(path):
    return SentencePieceModel(path)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def corpus(spark, tiny_fleet):
    return values(load_table(spark, tiny_fleet, "documents"), "text", "doc_id")


def keys(texts, start=0):
    return np.arange(start, start + len(texts)) * 7919


@settings(deadline=None)
@given(TEXTS)
def test_encoding_without_dropout_matches_sentencepiece(model, library, texts):
    texts = [text.replace(SPACE_SYMBOL, "_") for text in texts]
    assert model.encode(texts, keys(texts), 0).to_pylist() == library.encode(texts)


@settings(deadline=None)
@given(TEXTS, st.sampled_from([0, 0.1, 0.6, 1]))
def test_encode_decode_round_trip(model, library, texts, dropout):
    ids = model.encode(texts, keys(texts, -2), dropout)
    assert model.decode(ids).to_pylist() == texts
    assert [library.decode(token_ids) for token_ids in ids.to_pylist()] == texts


def test_dropout_token_count_matches_sentencepiece_sampling(model, library, corpus):
    assert model.encode(corpus, keys(corpus), 0).to_pylist() == library.encode(corpus)
    expected_token_count = sum(
        map(len, library.encode(corpus, enable_sampling=True, alpha=0.1))
    )
    assert len(model.encode(corpus, keys(corpus), 0.1).values) == pytest.approx(
        expected_token_count, rel=0.01
    )


def test_heap_and_vectorized_paths_drop_same_merges(model, corpus, monkeypatch):
    texts = [*corpus[:20], "=" * 40, " " * 40]
    vectorized_ids = model.encode(texts, keys(texts), 0.3)
    monkeypatch.setattr(sentence_pieces, "_SHORT_STRETCH", 1)
    assert model.encode(texts, keys(texts), 0.3) == vectorized_ids


def test_pair_table_lookup_matches_merge_rules(model):
    random_pairs = np.random.default_rng(0).integers(0, model.foreign + 1, (50_000, 2))
    pairs = np.concatenate([list(model.merges), random_pairs])
    actual = np.minimum(model.pairs.get(*pairs.T), model.foreign)
    assert actual.tolist() == [
        model.merges.get((a, b), model.foreign) for a, b in pairs.tolist()
    ]


def test_long_text_encoding_is_memory_bounded_and_independent_of_block_size(
    model, corpus, monkeypatch
):
    texts = [(" ".join(corpus) * 10)[:1_000_000]]
    tracemalloc.start()
    try:
        ids = model.encode(texts, keys(texts), 0.1)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 50 * len(texts[0])
    monkeypatch.setattr(sentence_pieces, "_BLOCK", 2_000)
    assert model.encode(texts, keys(texts), 0.1) == ids


def test_token_ids_depend_on_seed_not_partitioning(spark, tiny_fleet, path):
    docs = load_table(spark, tiny_fleet, "documents")
    rows = records(sentencepiece_dropout(spark, tiny_fleet), "doc_id")
    assert len(rows) == docs.count() and all(row["lossless"] for row in rows)
    ids = [row["ids"] for row in rows]
    assert values(encode_texts(docs.repartition(3), path), "ids", "doc_id") == ids
    reseeded_ids = values(encode_texts(docs, path, seed=1), "ids", "doc_id")
    assert np.mean([a != b for a, b in zip(ids, reseeded_ids, strict=True)]) > 0.9


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs, path):
    for row in records(decode_ids(encode_texts(odd_docs, path), path, into="decoded")):
        assert row["decoded"] == (row["text"] or "") and bool(row["ids"]) == bool(
            row["text"]
        )
    assert decode_ids(encode_texts(no_docs, path), path).collect() == []
    invalid_ids_df = create_local_dataframe(
        spark, [(None,), ([1, None, -5, 10**6, 2],)], "ids array<int>"
    )
    assert values(decode_ids(invalid_ids_df, path), "text", "text") == ["", "�" * 3]
