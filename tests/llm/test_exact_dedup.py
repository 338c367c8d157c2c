import pytest
from pyspark.sql.functions import col

from rainspark.llm.exact_dedup import find_exact_duplicates, fold_ascii_case
from rainspark.llm.queries import exact_deduplication
from rainspark.llm.queries_sql import CASE_INSENSITIVE_DUPLICATE_GROUPS
from tests.llm.corpora import documents
from tests.support import assert_same_rows, records, run_sql, values


def test_query_matches_reference_sql(spark, fleet):
    assert_same_rows(
        exact_deduplication(spark, fleet),
        run_sql(fleet, CASE_INSENSITIVE_DUPLICATE_GROUPS),
    )


@pytest.mark.parametrize(("fan_in", "levels"), [(2, 4), (8, 2)])
def test_multilevel_merge_keeps_smallest_id(spark, capsys, fan_in, levels):
    docs = spark.range(0, 900, 1, 11).selectExpr(
        "id as doc_id", "if(id % 3 = 0, 'hot', string(id % 99)) as text"
    )
    result_df = find_exact_duplicates(docs, fan_in=fan_in)
    result_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("REPARTITION_BY_COL") == levels and "Python" not in plan
    rows = records(result_df, "doc_id")
    assert [row["keep_id"] for row in rows] == [
        n % 99 if n % 3 else 0 for n in range(900)
    ]
    assert (rows[0]["group_size"], rows[1]["group_size"]) == (300, 10)


def test_case_folding_is_ascii_only(spark):
    docs = documents(spark, ["Rain É", "RAIN É", "rain é", "RAIN", "rain", "rain "])
    result_df = find_exact_duplicates(
        docs, fold_ascii_case(col("text")), keep="largest"
    )
    assert values(result_df, "keep_id", "doc_id") == [1, 1, 2, 4, 4, 5]


def test_handles_edge_case_rows(odd_docs, no_docs):
    actual = records(find_exact_duplicates(odd_docs, keep="largest"), "doc_id")
    assert [(row["keep_id"], row["group_size"], row["kept"]) for row in actual] == [
        (1, 3, False),
        (-(2**63), 1, True),
        *[(1, 3, True)] * 2,
        (3, 2, False),
        (3, 2, True),
        *[(doc_id, 1, True) for doc_id in (4, 5, 6)],
    ]
    assert find_exact_duplicates(no_docs).count() == 0
