"""Features of a record's drop histogram (`dsd`), spectrum (`fft`) and sub-minute series (`pft`).

Select feature groups and add them in a single call::

    add_bin_features(observations, shape("dsd"), peaks("fft"), band_integrals())

The input may use the wide or packed layout. NaN and infinite values are treated as missing and
never appear in the added columns. No shuffle is required.
"""

from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, when

from rainspark.functions import bins
from rainspark.functions.energy import (
    BIN_LOWER_ENERGIES,
    BIN_MIDPOINT_ENERGIES,
    energy_to_bin,
)
from rainspark.operators.layout import bin_sql_expressions
from rainspark.schemas import BIN_COLUMNS

WEIGHTED_BIN_COLUMNS = tuple(f"{name}_weighted" for name in BIN_COLUMNS["dsd"])

# Spectrum layout: the bin width, the lower and upper halves, and the frequency band of rain.
HERTZ_PER_BIN = 400 / 19
LOW_BAND = slice(0, 19)
HIGH_BAND = slice(19, 38)
RAIN_BAND = slice(5, 8)
INTEGRAL_BANDS = {"fft_integral_low": LOW_BAND, "fft_integral_high": HIGH_BAND}

# Spectral ratio methods, and the value each returns for a positive numerator over zero.
RATIO_METHODS = ("4to7", "integral_ratio")
BIN_RATIO_CAP = 10_000
BAND_RATIO_ON_ZERO_DENOMINATOR = 1_000_000


@dataclass(frozen=True)
class BinFeatures:
    """A group of features, as SQL expressions keyed by column name.

    `measured` expressions reference the family's `finite_bins`; `derived` expressions may also
    reference the `measured` columns. Columns prefixed with `_` are dropped from the output.
    """

    family: str
    measured: Mapping[str, str]
    derived: Mapping[str, str] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        """The names of the group's output columns."""
        return [
            name for name in (*self.measured, *self.derived) if not name.startswith("_")
        ]


def finite_bins(family: str) -> list[str]:
    """Return the temporary column names of a family's finite-or-null bins, for `BinFeatures`."""
    return [f"_{name}" for name in BIN_COLUMNS[family]]


def add_bin_features(df: DataFrame, *groups: BinFeatures) -> DataFrame:
    """Add each group's columns. Groups share projections, so the wide row is copied only once."""
    if not groups:
        return df
    cleaned = {
        name: bins.finite_term(expr)
        for family in dict.fromkeys(group.family for group in groups)
        for name, expr in zip(
            finite_bins(family), bin_sql_expressions(df, family), strict=True
        )
    }
    measured = ChainMap(*(group.measured for group in reversed(groups)))
    derived = ChainMap(*(group.derived for group in reversed(groups)))
    df = df.drop(*set(df.columns).intersection([*measured, *derived]))
    for projection in (cleaned, measured, derived):
        df = df.selectExpr(
            "*", *(f"{sql} as {name}" for name, sql in projection.items())
        )
    return df.drop(
        *(name for name in (*cleaned, *measured, *derived) if name.startswith("_"))
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on computed bin features while preventing predicate pushdown.

    Spark would push a regular filter below the projections by inlining their long expressions,
    which takes minutes to plan. Exploding to zero or one row filters without being pushed down.
    """
    filter_generator = explode(when(condition, array(lit(0))))
    return df.withColumn("_kept", filter_generator).drop("_kept")


def drop_energy(
    name: str, weights: Sequence[float] = BIN_LOWER_ENERGIES
) -> BinFeatures:
    """Define total energy as the weighted sum of non-missing drop bins, or 0 if there are none."""
    total = bins.bin_sum(bins.apply_weights(finite_bins("dsd"), weights))
    return BinFeatures("dsd", {f"_{name}": total}, {name: bins.finite_term(f"_{name}")})


def weighted_bins(weights: Sequence[float] = BIN_LOWER_ENERGIES) -> BinFeatures:
    """Define `dsd<i>_weighted`: each bin times its weight, by default its lower energy edge."""
    products = map(bins.finite_term, bins.apply_weights(finite_bins("dsd"), weights))
    return BinFeatures("dsd", dict(zip(WEIGHTED_BIN_COLUMNS, products, strict=True)))


def drop_count() -> BinFeatures:
    """Define `drops`: the total drop count across all bins."""
    return BinFeatures("dsd", {"drops": bins.bin_sum(finite_bins("dsd"))})


def shape(family: str) -> BinFeatures:
    """Define `<family>_skew` and `<family>_kurtosis`, both null if any bin is missing."""
    moment_columns = [f"_{family}_moment{order}" for order in (1, 2, 3, 4)]
    return BinFeatures(
        family,
        dict(
            zip(moment_columns, bins.shifted_moments(finite_bins(family)), strict=True)
        ),
        {
            f"{family}_skew": bins.finite_term(bins.skew(*moment_columns[:3])),
            f"{family}_kurtosis": bins.finite_term(bins.kurtosis(*moment_columns)),
        },
    )


def maximum(family: str) -> BinFeatures:
    """Define `<family>_max`, ignoring missing bins."""
    return BinFeatures(family, {f"{family}_max": bins.bin_max(finite_bins(family))})


def statistics(family: str, sample: bool = False) -> BinFeatures:
    """Define `<family>_max`, `_min`, `_mean` and `_std`, ignoring missing bins.

    Uses the population standard deviation, or the sample standard deviation if `sample` is set.
    """
    bin_columns = finite_bins(family)
    count_col = f"_{family}_present"
    mean_col = f"_{family}_mean"
    sum_squares = f"if({family}_max = {family}_min, 0D, {bins.sum_squared_deviations(bin_columns, mean_col)})"
    degrees_of_freedom = (
        f"if({count_col} > {int(sample)}, {count_col} - {int(sample)}, null)"
    )
    return BinFeatures(
        family,
        {
            f"{family}_max": bins.bin_max(bin_columns),
            f"{family}_min": bins.bin_min(bin_columns),
            count_col: bins.non_null_count(bin_columns),
            mean_col: f"try_divide({bins.bin_sum(bin_columns)}, {bins.non_null_count(bin_columns)})",
        },
        {
            f"{family}_mean": bins.finite_term(mean_col),
            f"{family}_std": bins.finite_term(
                f"sqrt({sum_squares} / {degrees_of_freedom})"
            ),
        },
    )


def peaks(family: str) -> BinFeatures:
    """Define `<family>_peak_count`. Edge bins can be peaks and a plateau counts once."""
    slope_col = f"_{family}_outline"
    measured = {slope_col: bins.slope_pattern(finite_bins(family))}
    return BinFeatures(
        family, measured, {f"{family}_peak_count": bins.peak_count(slope_col)}
    )


def active_steps() -> BinFeatures:
    """Define `pft_count`: the number of two-second steps in the minute with a positive value."""
    return BinFeatures("pft", {"pft_count": bins.positive_count(finite_bins("pft"))})


def _band_area_exprs(
    spectrum: bins.SqlExpressions, bands: Mapping[str, slice]
) -> dict[str, str]:
    return {
        f"_{name}": bins.trapezoid_area(spectrum[band], HERTZ_PER_BIN)
        for name, band in bands.items()
    }


def band_integrals(bands: Mapping[str, slice] = INTEGRAL_BANDS) -> BinFeatures:
    """Define the area under each named spectral band, null if any of its bins is missing."""
    areas = _band_area_exprs(finite_bins("fft"), bands)
    return BinFeatures(
        "fft", areas, {name: bins.finite_term(f"_{name}") for name in bands}
    )


def _band_ratio_expr(numerator: str, denominator: str, fallback: int) -> str:
    return (
        f"case when {numerator} = 0D then 0D when {numerator} > 0D and {denominator} = 0D then {fallback}D "
        f"else try_divide({numerator}, {denominator}) end"
    )


def spectral_ratios(methods: Sequence[str] = RATIO_METHODS) -> BinFeatures:
    """Define the relative strength of rain frequencies in the spectrum, one column per method.

    `4to7` divides bin 4 by bin 7, and `integral_ratio` divides the rain band's area by the
    remaining area. Each is 0 when its numerator is 0, even if other bins are missing.
    """
    unknown = [method for method in methods if method not in RATIO_METHODS]
    if unknown:
        raise ValueError(
            f"unknown ratio method {unknown[0]!r}; choose from {RATIO_METHODS}"
        )
    *spectrum, last_bin = finite_bins("fft")
    measured, derived = {}, {}
    if "4to7" in methods:
        measured["_4to7"] = _band_ratio_expr(spectrum[4], spectrum[7], BIN_RATIO_CAP)
        capped = f"if(_4to7 > {BIN_RATIO_CAP}D, {BIN_RATIO_CAP}D, _4to7)"
        derived["spectral_sensitivity_ratio_4to7"] = bins.finite_term(capped)
    if "integral_ratio" in methods:
        # Some firmware writes a corrupt negative value to the last bin, so clamp it to zero.
        clamped = [*spectrum, f"if({last_bin} < 0D, 0D, {last_bin})"]
        measured |= _band_area_exprs(
            clamped, {"rain": RAIN_BAND, "low": LOW_BAND, "high": HIGH_BAND}
        )
        ratio = _band_ratio_expr(
            "_rain", "_high + (_low - _rain)", BAND_RATIO_ON_ZERO_DENOMINATOR
        )
        derived["spectral_sensitivity_ratio_integral_range"] = bins.finite_term(ratio)
    return BinFeatures("fft", measured, derived)


def add_weighted_dsd(
    df: DataFrame, weights: Sequence[float] = BIN_LOWER_ENERGIES
) -> DataFrame:
    """Add the 32 weighted bins and their total, `weighted_dsd_sum`."""
    return add_bin_features(
        df, weighted_bins(weights), drop_energy("weighted_dsd_sum", weights)
    )


def add_mean_drop(df: DataFrame) -> DataFrame:
    """Add the number of `drops`, their `mean_energy` using bin midpoints, and its `energy_bin`."""
    total_energy = bins.bin_sum(
        bins.apply_weights(finite_bins("dsd"), BIN_MIDPOINT_ENERGIES)
    )
    mean_energy = bins.finite_term(
        "if(drops > 0D, try_divide(_middle_energy, drops), null)"
    )
    group = BinFeatures(
        "dsd", {"_middle_energy": total_energy}, {"mean_energy": mean_energy}
    )
    features_df = add_bin_features(df, drop_count(), group)
    return features_df.withColumn("energy_bin", energy_to_bin("mean_energy"))


def summarize_pft(df: DataFrame) -> DataFrame:
    """Replace the sub-minute series with its sample statistics and active step count."""
    summary_df = add_bin_features(df, statistics("pft", sample=True), active_steps())
    return summary_df.drop("pft", *BIN_COLUMNS["pft"])
