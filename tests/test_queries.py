"""Compare each query that has a SQL equivalent against DuckDB, using dirty and skewed tables."""

import re
from importlib import import_module

import pytest

from tests.support import assert_same_rows, run_sql

QUERY_MODULES = (
    "alignment",
    "history",
    "features",
    "sound",
    "models",
    "health",
    "validation",
    "streams",
)
UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|collect_list"
)


def iter_queries_with_sql():
    for module_name in QUERY_MODULES:
        query_module = import_module(f"rainspark.queries.{module_name}")
        statements = vars(import_module(f"rainspark.queries.{module_name}_sql"))
        for name, query in vars(query_module).items():
            if (
                name.upper() in statements
                and getattr(query, "__module__", "") == query_module.__name__
            ):
                yield pytest.param(query, statements[name.upper()], id=name)


@pytest.mark.parametrize(("query", "statement"), list(iter_queries_with_sql()))
def test_query_matches_reference_sql(spark, rough_fleet, query, statement, capsys):
    result_df = query(spark, rough_fleet)
    expected = run_sql(rough_fleet, statement)
    assert expected.num_rows > 0
    assert_same_rows(result_df, expected)
    result_df.explain()
    assert not UNSCALABLE_PLAN_PATTERN.search(capsys.readouterr().out)
