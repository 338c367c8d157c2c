import random
from fractions import Fraction

import pytest

from rainspark.llm import line_dedup
from rainspark.llm.line_dedup import remove_duplicate_lines
from rainspark.llm.queries import line_deduplication
from rainspark.llm.word_order import WordOrder
from rainspark.session import create_local_dataframe
from rainspark.sources.tables import load_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import records, values


def brute_force_dedup_lines(texts, threshold=Fraction(4, 5)):
    seen_word_sets, deduped_texts = [], []
    for text in texts:
        kept_lines = []
        for line in text.split("\n"):
            words = set(line.lower().split())
            numerator, denominator = threshold.as_integer_ratio()
            if not any(
                len(words & seen) * denominator >= len(words | seen) * numerator
                for seen in seen_word_sets
            ):
                kept_lines.append(line)
            seen_word_sets += [words] if words else []
        deduped_texts.append("\n".join(kept_lines))
    return deduped_texts


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_matches_brute_force_near_threshold_in_every_length_bucket(spark, threshold):
    rng, lines = random.Random(1), []
    for seed, size in enumerate(
        [1, 2, 4, 5, 9, 10, 30, 72, 88, 100, 110, 400, 460, 560, 900] * 2
    ):
        base_line = generate_text(seed, size, 12 if size < 30 else 3000)
        for _ in range(10):
            words = replace_random_words(
                base_line, rng.randint(0, size // 8), rng.random()
            ).split()
            lines.append(
                " ".join(rng.sample(words, rng.randint(-(-size * 7 // 10), size)))
            )
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    deduped_df = remove_duplicate_lines(
        documents(spark, texts), float(threshold), rarity_slots=64
    )
    assert values(deduped_df, "text", "doc_id") == brute_force_dedup_lines(
        texts, threshold
    )


def test_detects_duplicate_with_rare_extra_words_in_next_length_bucket(spark):
    # Synthetic lines; each pair has its own disjoint vocabulary.
    texts = []
    for num_shared, num_extra in [
        (79, 10),
        (338, 43),
        (72, 17),
        (88, 22),
        (380, 95),
        (88, 23),
        (380, 96),
    ]:
        for sizes in (
            [num_shared, num_shared + num_extra],
            [num_shared + num_extra, num_shared],
        ):
            words = [f"p{len(texts)}w{i}" for i in range(num_shared + num_extra)]
            texts += [" ".join(words[:size]) for size in sizes]
    expected = brute_force_dedup_lines(texts)
    assert [not text for text in expected[1::2]] == [True] * 10 + [False] * 4
    assert (
        values(remove_duplicate_lines(documents(spark, texts)), "text", "doc_id")
        == expected
    )


def test_query_matches_brute_force(spark, tiny_fleet):
    texts = values(load_table(spark, tiny_fleet, "documents"), "text", "doc_id")
    actual = records(line_deduplication(spark, tiny_fleet), "doc_id")
    expected = brute_force_dedup_lines(texts)
    assert [row["text"] for row in actual] == expected != texts
    expected_line_counts = [len(text.split("\n")) if text else 0 for text in expected]
    assert [row["n_lines"] - row["n_removed"] for row in actual] == expected_line_counts


def test_removes_duplicates_of_already_removed_lines(spark):
    rows = [
        (1, "a b c d\n\nA\tb c d e\r\n"),
        (2, "b c d e\nb c x"),
        (3, "p q"),
        (3, "r s\nb c x"),
    ]
    docs = create_local_dataframe(spark, rows, "doc_id int, text string")
    deduped_df = remove_duplicate_lines(docs, rarity_slots=64)
    assert values(deduped_df, "text", "doc_id", "text") == [
        "a b c d\n\n",
        "b c x",
        "p q",
        "r s",
    ]


def test_deduplicates_cluster_with_more_lines_than_representatives(spark):
    base_lines = [generate_text(size, size, 10**6) for size in (10, 19, 95)]
    texts = [
        "\n".join(replace_random_words(line, i % 4, i) for line in base_lines)
        for i in range(1, 150)
    ]
    deduped_df = remove_duplicate_lines(
        documents(spark, texts), rarity_slots=4096, counts=True
    )
    actual = records(deduped_df, "doc_id")
    expected = brute_force_dedup_lines(texts)
    assert [row["text"] for row in actual] == expected
    assert [3 - row["n_removed"] for row in actual] == [
        len(text.splitlines()) for text in expected
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    deduped_df = remove_duplicate_lines(odd_docs, rarity_slots=64)
    expected = [
        (doc_id, "" if doc_id == 6 else text) for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert sorted((row[:2] for row in deduped_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
    assert deduped_df.drop("text").exceptAll(odd_docs.drop("text")).isEmpty()
    assert remove_duplicate_lines(no_docs, rarity_slots=64).count() == 0


def test_frequency_table_is_planned_as_subquery_not_column(spark, capsys):
    texts_df = spark.range(3).selectExpr(
        "id as doc_id", "id as version", "string(id) as text"
    )
    line_dedup._compute_line_signatures(
        texts_df, WordOrder.of(texts_df, 64), Fraction(4, 5)
    ).explain()
    plan = capsys.readouterr().out
    assert "Subquery" in plan and "rarity#" not in plan
