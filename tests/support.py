"""Test helpers to build small DataFrames, query Parquet tables with DuckDB, and compare results."""

import math
import os
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rainspark.schemas import BIN_COLUMNS, TABLE_SCHEMAS
from rainspark.session import create_local_dataframe

NAN, INF = math.nan, math.inf
START = datetime(2023, 1, 5, tzinfo=UTC)


def at(minutes: float = 0, seconds: float = 0, days: int = 0) -> datetime:
    return START + timedelta(days=days, minutes=minutes, seconds=seconds)


def spread(**values_by_family: Sequence[float | None]) -> dict[str, float | None]:
    """Map each bin family's values to its bin column names, starting from the first bin."""
    return {
        name: value
        for family, bin_values in values_by_family.items()
        for name, value in zip(BIN_COLUMNS[family], bin_values, strict=False)
    }


def table(spark: SparkSession, table_name: str, *rows: dict) -> DataFrame:
    """Create a DataFrame from rows using a fleet table's schema; omitted columns are null."""
    schema = TABLE_SCHEMAS[table_name]
    assert all(set(row) <= set(schema.names) for row in rows)
    return create_local_dataframe(
        spark, ([row.get(n) for n in schema.names] for row in rows), schema.toDDL()
    )


def write_files(
    directory: Path, contents: dict[str, str], mtime: float | None = None
) -> None:
    for name, text in contents.items():
        path = directory / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
        if mtime is not None:
            os.utime(path, (mtime, mtime))


def records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect the rows as dictionaries with timezone-aware timestamps."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def values(df: DataFrame, column: str, *order_by: str) -> list:
    return [row[column] for row in records(df, *order_by)]


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"create view {path.stem} as from '{path}'")
        return conn.sql(query).to_arrow_table()


def _null_safe_sort_key(value: object) -> tuple:
    if isinstance(value, list):
        return (1, [_null_safe_sort_key(element) for element in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value + 1.234567e-4:.7g}"))
    return (0,) if value is None else (1, value)


def _sort_rows(rows: Iterable[dict], columns: Sequence[str]) -> list[dict]:
    return sorted(
        rows, key=lambda row: [_null_safe_sort_key(row[name]) for name in columns]
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _base_type_name(data_type: pa.DataType) -> str:
    return str(data_type).split("[")[0].split("<")[0].removeprefix("large_")


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match within floating-point tolerance, in any row order."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    dtypes = {field.name: _base_type_name(field.type) for field in actual_table.schema}
    assert list(dtypes.items()) == [
        (field.name, _base_type_name(field.type)) for field in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows
    sort_columns = sorted(dtypes, key=lambda name: dtypes[name] == "double")
    sorted_rows = (
        _sort_rows(arrow_table.to_pylist(), sort_columns)
        for arrow_table in (actual_table, expected_table)
    )
    for actual_row, expected_row in zip(*sorted_rows, strict=True):
        differences = {
            n: (actual_row[n], expected_row[n])
            for n in dtypes
            if not _values_match(actual_row[n], expected_row[n])
        }
        assert not differences, f"{differences} in {actual_row}"
