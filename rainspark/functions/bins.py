"""SQL expression builders for row-wise statistics over bins.

Each function takes the bins as SQL expressions that are finite or null, and unrolls the arithmetic:
Spark generates code for such expressions, whereas it interprets array lambdas. Some statistics
ignore null bins and others return null if any bin is null; each docstring says which.
"""

from collections.abc import Iterable, Sequence
from itertools import pairwise

SqlExpressions = Sequence[str]


def finite_term(term: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if(abs({term}) < double('inf'), {term}, null)"


def _sum(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms)})"


def apply_weights(bins: SqlExpressions, weights: Sequence[float]) -> list[str]:
    """Multiply each bin by its weight."""
    if len(weights) != len(bins):
        raise ValueError(f"expected {len(bins)} weights, got {len(weights)}")
    return [
        f"{term} * {float(weight)!r}D"
        for term, weight in zip(bins, weights, strict=True)
    ]


def bin_max(bins: SqlExpressions) -> str:
    """Return the maximum bin value, ignoring nulls."""
    return f"greatest({', '.join(bins)})"


def bin_min(bins: SqlExpressions) -> str:
    """Return the minimum bin value, ignoring nulls."""
    return f"least({', '.join(bins)})"


def bin_sum(bins: SqlExpressions) -> str:
    """Sum the bins, ignoring nulls; 0 if all are null."""
    return _sum(f"coalesce({term}, 0D)" for term in bins)


def non_null_count(bins: SqlExpressions) -> str:
    """Count the non-null bins."""
    return _sum(f"int({term} is not null)" for term in bins)


def positive_count(bins: SqlExpressions) -> str:
    """Count the bins greater than 0."""
    return _sum(f"if({term} > 0D, 1, 0)" for term in bins)


def sum_squared_deviations(bins: SqlExpressions, center: str) -> str:
    """Sum the squared deviations from `center`, ignoring nulls."""
    return bin_sum([f"pow({term} - {center}, 2D)" for term in bins])


def shifted_moments(bins: SqlExpressions) -> list[str]:
    """Return the first four moments about the first bin's value; null if any bin is null.

    Shifting by a bin value keeps the derived central moments numerically stable without a second
    pass, and makes them exactly 0 when all bins are equal.
    """
    deviations = [f"({term} - {bins[0]})" for term in bins[1:]]
    power_templates = (
        "{0}",
        "({0} * {0})",
        "({0} * {0}) * {0}",
        "({0} * {0}) * ({0} * {0})",
    )
    return [
        f"{_sum(map(template.format, deviations))} / {len(bins)}D"
        for template in power_templates
    ]


def skew(m1: str, m2: str, m3: str) -> str:
    """Compute population skewness from `shifted_moments`; 0 if all bins are equal."""
    central_m3 = f"{m3} - {m1} * (3D * {m2} - 2D * {m1} * {m1})"
    return f"if({m2} = 0D, 0D, try_divide({central_m3}, pow({m2} - {m1} * {m1}, 1.5D)))"


def kurtosis(m1: str, m2: str, m3: str, m4: str) -> str:
    """Compute population excess kurtosis from `shifted_moments`; -3 if all bins are equal."""
    m1_squared = f"{m1} * {m1}"
    central_m4 = f"{m4} - {m1} * (4D * {m3} - {m1} * (6D * {m2} - 3D * {m1_squared}))"
    return f"if({m2} = 0D, 0D, try_divide({central_m4}, pow({m2} - {m1_squared}, 2D))) - 3D"


def trapezoid_area(bins: SqlExpressions, step: float) -> str:
    """Integrate bins spaced `step` apart with the trapezoidal rule; null if any bin is null."""
    return f"{step!r}D * ({_sum(bins)} - ({bins[0]} + {bins[-1]}) / 2D)"


def slope_pattern(bins: SqlExpressions) -> str:
    """Encode the slopes between adjacent bins: `u` up, `d` down, `?` unknown, empty if equal.

    Both ends are padded with the minimum bin value, so that an edge bin can be a peak. If the
    first bin is null, the padding is null too.
    """
    padding = f"if({bins[0]} is null, null, {bin_min(bins)})"
    slope_codes = (
        f"case when {a} < {b} then 'u' when {a} > {b} then 'd' when {a} = {b} then '' else '?' end"
        for a, b in pairwise([padding, *bins, padding])
    )
    return f"concat({', '.join(slope_codes)})"


def peak_count(pattern: str) -> str:
    """Count local maxima, including plateaus, as the occurrences of `ud` in a `slope_pattern`."""
    return f"octet_length({pattern}) - octet_length(replace({pattern}, 'ud', 'u'))"
