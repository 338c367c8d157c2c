"""Short-term trends: least-squares slopes over a series' most recent rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from rainspark.functions.values import finite_or_null, quoted
from rainspark.operators.windows import add_trailing_values
from rainspark.schemas import require_columns

SLOPE_WINDOW_ROWS = 4
SLOPE_SUFFIX = "_roc"


def _regression_stats(array_col: str, window_size: int) -> Column:
    """Return the count, index sum, squared-index sum and minimum of an array's non-null elements."""

    def power_sum_sql(power: int) -> str:
        return " + ".join(
            f"if({array_col}[{x}] is null, 0D, {x**power}D)" for x in range(window_size)
        )

    sums = f"{power_sum_sql(0)} as n, {power_sum_sql(1)} as x, {power_sum_sql(2)} as xx"
    return expr(f"struct({sums}, array_min({array_col}) as low)")


def _least_squares_slope(array_col: str, stats_col: str, window_size: int) -> Column:
    """Return the least-squares slope. Subtracting the minimum makes it exactly 0 for a constant series."""
    terms = (
        f"coalesce(({x}D * {stats_col}.n - {stats_col}.x) * ({array_col}[{x}] - {stats_col}.low), 0D)"
        for x in range(window_size)
    )
    return expr(
        f"try_divide({' + '.join(terms)}, {stats_col}.n * {stats_col}.xx - {stats_col}.x * {stats_col}.x)"
    )


def add_rolling_slopes(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = ("device",),
    order: Sequence[str] = ("time",),
    window_size: int = SLOPE_WINDOW_ROWS,
    also_recent: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add `<column>_roc`, the slope against row position over the last `window_size` rows.

    Non-finite values are skipped but keep their position. The slope is null if fewer than two
    values remain. Rows with a null key in `by` are kept, with null slopes. If `by` is empty, the
    whole table is one series. `also_recent` specifies extra `add_trailing_values` arrays to
    compute over the same window.
    """
    if window_size < 2:
        raise ValueError("a slope needs at least two rows")
    require_columns(df, [*columns, *by, *order], "a rolling slope")
    values = {
        f"_value_{i}": finite_or_null(col(name).cast("double"))
        for i, name in enumerate(columns)
    }
    trailing_cols = {f"_recent{name}": name for name in values}
    keys_not_null = expr(
        " and ".join(["true", *(f"{quoted(key)} is not null" for key in by)])
    )
    slopes = {
        name
        + SLOPE_SUFFIX: when(
            keys_not_null, _least_squares_slope(array, f"_fit{array}", window_size)
        )
        for name, array in zip(columns, trailing_cols, strict=True)
    }
    all_trailing_cols = {**trailing_cols, **(also_recent or {})}
    return (
        add_trailing_values(
            df.withColumns(values), all_trailing_cols, window_size, by, order
        )
        .withColumns(
            {
                f"_fit{array}": _regression_stats(array, window_size)
                for array in trailing_cols
            }
        )
        .withColumns(slopes)
        .withColumns({name: finite_or_null(name) for name in slopes})
        .drop(*values, *trailing_cols, *(f"_fit{array}" for array in trailing_cols))
    )
