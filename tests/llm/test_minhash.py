import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from rainspark.llm.minhash import (
    DartMinHash,
    drop_near_duplicates,
    find_near_copies,
    weighted_jaccard,
)
from rainspark.llm.queries import minhash_near_dedup
from rainspark.sources.tables import load_table
from tests.llm.corpora import (
    documents,
    replace_random_words,
    find_connected_components,
    generate_text,
)
from tests.support import values


def brute_force_cluster_ids(texts):
    def compute_shingle_weights(text):
        words = text.lower().split()
        counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        return {shingle: 1 + math.log(count) for shingle, count in counts.items()}

    def is_similar(a, b):
        intersection = sum(
            min(doc_weights[a][key], doc_weights[b][key])
            for key in doc_weights[a].keys() & doc_weights[b].keys()
        )
        return intersection / (totals[a] + totals[b] - intersection) >= 0.8

    doc_weights = [compute_shingle_weights(text) for text in texts]
    totals = [sum(weights.values()) for weights in doc_weights]
    ids = range(len(texts))
    return list(
        find_connected_components(
            ids, (pair for pair in combinations(ids, 2) if is_similar(*pair))
        ).values()
    )


@pytest.mark.parametrize("size", [1, 40, 5000])
def test_signature_collision_rate_approximates_weighted_jaccard(size):
    minhash = DartMinHash(bands=500)
    rng = np.random.default_rng(size)
    elements = np.sort(rng.integers(2**63, size=size).astype(np.uint64))
    set_a, set_b = ((elements, rng.uniform(0.2, 4, size)) for _ in range(2))
    collision_rate = np.mean(minhash.signature(*set_a) == minhash.signature(*set_b))
    assert collision_rate == pytest.approx(weighted_jaccard(set_a, set_b), abs=0.035)


def test_clusters_match_brute_force_near_threshold(spark):
    texts = [
        replace_random_words(generate_text(n % 6, 200), n % 7, seed=n)
        for n in range(240)
    ]
    texts += [
        f"{generate_text(7, 100)} {generate_text(100 + n, n)}" for n in range(5, 45)
    ]
    texts += [texts[0].upper()] * 50
    expected = brute_force_cluster_ids(texts)
    assert 7 < len(set(expected)) < 200
    assert (
        values(find_near_copies(documents(spark, texts)), "group_id", "doc_id")
        == expected
    )


def test_clusters_near_duplicates_when_bucket_representative_matches_neither(spark):
    prefix = generate_text(0, 300)
    texts = [
        prefix,
        f"{prefix} {generate_text(1, 90)} a",
        f"{prefix} {generate_text(1, 90)} b",
    ]
    minhash = DartMinHash(bands=1, rows=1)
    assert (
        len({int(minhash.signature(*minhash.shingles(text))[0]) for text in texts}) == 1
    )
    clusters_df = find_near_copies(documents(spark, texts), minhash)
    assert values(clusters_df, "group_id", "doc_id") == [0, 1, 1]


def test_query_matches_brute_force(spark, tiny_fleet):
    texts = values(load_table(spark, tiny_fleet, "documents"), "text", "doc_id")
    result_df = minhash_near_dedup(spark, tiny_fleet)
    assert values(result_df, "group_id", "doc_id") == brute_force_cluster_ids(texts)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert values(deduped_df, "doc_id", "doc_id") == [None, -(2**63), 1, 2, 5]
    assert deduped_df.exceptAll(odd_docs).isEmpty()
    assert drop_near_duplicates(no_docs).count() == 0
