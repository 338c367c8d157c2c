"""Convert acoustic records between wide (one column per bin) and packed (one array per family) layouts."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, coalesce, lit
from pyspark.sql.types import DoubleType, StructField

from rainspark.functions.values import quoted
from rainspark.schemas import BIN_COUNTS, BIN_COLUMNS, require_columns


def bin_sql_expressions(df: DataFrame, family: str) -> list[str]:
    """Return SQL expressions that read the `dsd`, `fft` or `pft` bins as doubles from either layout."""
    if family not in BIN_COLUMNS:
        raise ValueError(
            f"unknown bin family {family!r}; choose from {', '.join(BIN_COLUMNS)}"
        )
    dtypes = dict(df.dtypes)
    if family in dtypes:
        return [f"get({family}, {i})" for i in range(BIN_COUNTS[family])]
    require_columns(df, BIN_COLUMNS[family], f"reading the {family} bins")
    return [
        name if dtypes[name] == "double" else f"cast({name} as double)"
        for name in BIN_COLUMNS[family]
    ]


def _nan_to_null_sql(field: StructField) -> str:
    name = quoted(field.name)
    return (
        f"nanvl({name}, null) as {name}"
        if isinstance(field.dataType, DoubleType)
        else name
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns. Infinities are preserved."""
    return df.selectExpr(*map(_nan_to_null_sql, df.schema))


def pack_bins(df: DataFrame) -> DataFrame:
    """Pack the numbered bin columns into `dsd`, `fft` and `pft` arrays and replace NaN with null.

    Each array takes the position of its first bin column and always has its full length. Families
    that are already packed are left unchanged. Raises an error if a bin column is missing.
    """
    select_exprs = {field.name: _nan_to_null_sql(field) for field in df.schema}
    for family, bin_cols in BIN_COLUMNS.items():
        if family in select_exprs:
            continue
        elements = ", ".join(
            f"nanvl({expr}, null)" for expr in bin_sql_expressions(df, family)
        )
        select_exprs[bin_cols[0]] = f"array({elements}) as {family}"
        for name in bin_cols[1:]:
            del select_exprs[name]
    return df.selectExpr(*select_exprs.values())


def unpack_bins(df: DataFrame) -> DataFrame:
    """Expand the bin arrays into one column per bin. This is the inverse of `pack_bins`."""
    select_exprs = []
    for name in df.columns:
        if name in BIN_COLUMNS:
            select_exprs += map(
                "{} as {}".format, bin_sql_expressions(df, name), BIN_COLUMNS[name]
            )
        else:
            select_exprs.append(quoted(name))
    return df.selectExpr(*select_exprs)


def null_bin_array(family: str) -> Column:
    """Return a full-length array of nulls that represents a missing record."""
    return array_repeat(lit(None).cast("double"), BIN_COUNTS[family])


def fill_missing_bins(df: DataFrame) -> DataFrame:
    """Replace null bin arrays with arrays of nulls in packed rows that have no acoustic record."""
    return df.withColumns(
        {family: coalesce(family, null_bin_array(family)) for family in BIN_COLUMNS}
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
