import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rainspark.llm.bin_plan import best_fit_decreasing, plan_sequences
from rainspark.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from rainspark.llm.queries import BYTE_BPE_FILE, best_fit_packing
from rainspark.llm.tokens import BatchEncoder, get_tokenizer_path
from rainspark.session import create_local_dataframe
from rainspark.sources.tables import load_table
from tests.llm.corpora import EDGE_CASE_ROWS, with_clashing_columns
from tests.support import records

FRAGMENTS = [*" \n\t  \x1c'sé雨1.,", "  ", " a", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[BYTE_BPE_FILE, "word_bpe_49k.json"])
def encoders(request):
    path = get_tokenizer_path(request.param)
    return BatchEncoder(path), Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def assert_contiguous_packing(pieces, capacity):
    end_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == end_offsets[piece["sequence_id"]]
        end_offsets[piece["sequence_id"]] += piece["length"]
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
@example(texts=["  \n", "  \n\n<|endoftext|>"])
def test_batch_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ((ids, counts),) = encoder.encode(pa.array(["cut off", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == expected


@given(st.dictionaries(st.integers(1, 30), st.integers(0, 10**9)))
def test_plan_assigns_every_piece_exactly_once(length_counts):
    assigned_counts = Counter()
    for runs, num_sequences in plan_sequences(length_counts, 30):
        assert num_sequences > 0 and sum(length * count for length, count in runs) <= 30
        for length, count in runs:
            assigned_counts[length] += count * num_sequences
    assert assigned_counts == +Counter(length_counts)


@given(st.lists(st.integers(1, 30)))
def test_histogram_best_fit_matches_per_piece_best_fit(lengths):
    expected_gaps = []
    for length in sorted(lengths, reverse=True):
        best_gap = min((gap for gap in expected_gaps if gap >= length), default=None)
        if best_gap is not None:
            expected_gaps.remove(best_gap)
        expected_gaps.append((best_gap or 30) - length)
    plan = best_fit_decreasing(Counter(lengths), 30)
    actual_gaps = [
        30 - sum(size * count for size, count in runs)
        for runs, num_sequences in plan
        for _ in range(num_sequences)
    ]
    assert sorted(actual_gaps) == sorted(expected_gaps)


def test_exact_complements_use_fewer_sequences_than_best_fit_alone():
    length_counts = {51: 6, 27: 6, 26: 6, 23: 12}
    assert (
        sum(pattern.sequences for pattern in best_fit_decreasing(length_counts, 100))
        == 11
    )
    assert sum(pattern.sequences for pattern in plan_sequences(length_counts, 100)) == 9


def test_query_splits_tokens_correctly_with_minimal_padding(spark, fleet, ids_of):
    pieces = records(best_fit_packing(spark, fleet), "doc_id", "piece")
    pieces_by_doc = defaultdict(list)
    for piece in pieces:
        pieces_by_doc[piece["doc_id"]].append(
            (piece["start"], piece["length"], piece["ids_crc32"])
        )
    for doc in records(load_table(spark, fleet, "documents")):
        ids = np.array(ids_of(doc["text"]), "<u4")
        end_offsets = list(range(len(ids), 0, -2048))[::-1]
        spans = zip([0, *end_offsets], end_offsets)
        assert pieces_by_doc[doc["doc_id"]] == [
            (start, end - start, zlib.crc32(ids[start:end])) for start, end in spans
        ]
    assert (
        assert_contiguous_packing(pieces, 2048)
        <= 1.01 * sum(piece["length"] for piece in pieces) / 2048
    )


def test_packed_sequences_contain_all_edge_case_rows(odd_docs, no_docs, ids_of):
    path = get_tokenizer_path(BYTE_BPE_FILE)
    pieces_df = with_clashing_columns(
        tokenize_and_split(odd_docs, path), ["row", "lane", "offset"]
    )
    packed_df = pack_pieces(pieces_df)
    assert_contiguous_packing(records(packed_df), 2048)
    sequences = {
        row["sequence_id"]: row["ids"] for row in records(assemble_sequences(packed_df))
    }
    tokens_by_doc = defaultdict(list)
    for row in records(packed_df, "piece"):
        ids = np.frombuffer(sequences[row["sequence_id"]], "<u4")
        tokens_by_doc[row["doc_id"]] += ids[row["offset"] :][: row["length"]].tolist()
    assert tokens_by_doc == {
        doc_id: ids_of(text) * (2 if doc_id == 1 else 1)
        for doc_id, text, _ in EDGE_CASE_ROWS
    }
    assert pack_pieces(tokenize_and_split(no_docs, path)).count() == 0


@pytest.mark.parametrize("length", [None, 11])
def test_rejects_null_or_oversized_piece_length(spark, length):
    pieces_df = create_local_dataframe(
        spark, [(1, 0, length)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(pieces_df, capacity=10)
