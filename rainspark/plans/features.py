"""The feature engineering job: derive the rainfall model's inputs from merged observations."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from rainspark.functions.values import all_finite, finite_or_null, parse_number
from rainspark.models.plausibility import CURVE_FEATURE, PlausibilityCurve
from rainspark.operators import acoustics, humidity
from rainspark.operators.trends import SLOPE_SUFFIX, add_rolling_slopes
from rainspark.schemas import require_columns

FEATURE_GROUPS = {
    "weighted_dsd": (*acoustics.WEIGHTED_BIN_COLUMNS, "weighted_dsd_sum"),
    "dew_point": ("dew_temp_difference", "dew_temp_ratio"),
    "precipitable_water": ("precipitable_water",),
    CURVE_FEATURE: (CURVE_FEATURE,),
    "internal_rh": ("internal_rh_delta", "internal_rh_ratio"),
    "fft_stats": ("fft_skew", "fft_kurtosis", "fft_max"),
    "fft_integrals": ("fft_integral_low", "fft_integral_high"),
    "spectral_ratios": tuple(acoustics.spectral_ratios().names),
    "dsd_stats": ("dsd_skew", "dsd_kurtosis", "dsd_max"),
    "dsd_peaks": ("dsd_peak_count",),
    "fft_peaks": ("fft_peak_count",),
    "pft_summary": ("pft_max", "pft_mean", "pft_min", "pft_std", "pft_count"),
    "slp_slope": ("slp_roc",),
    "slopes": ("swdw_roc", "internal_rh_ratio_roc", "rh_roc"),
}
DISABLED_BY_DEFAULT = ("precipitable_water", CURVE_FEATURE, "pft_summary", "slp_slope")

# Model inputs, in order: 10 features for the training job and 16 for the scoring job.
TRAINING_FEATURES = (
    "dsd_kurtosis",
    "fft_integral_low",
    "fft_integral_high",
    "fft_peak_count",
    "spectral_sensitivity_ratio_4to7",
    "rh_roc",
    "internal_rh_ratio_roc",
    "internal_rh_ratio",
    "dew_temp_difference",
    "swdw",
)
SCORING_FEATURES = (
    "weighted_dsd_sum",
    "dsd_max",
    "dsd_peak_count",
    "dsd_skew",
    *TRAINING_FEATURES,
    "pft_count",
    "pft_mean",
)

# Optional ID columns that distinguish observations with the same device and time.
ROW_ID_COLUMNS = ("row_id", "msg_id")

_BIN_FEATURES = (
    acoustics.weighted_bins(),
    acoustics.drop_energy("weighted_dsd_sum"),
    acoustics.band_integrals(),
    *(acoustics.spectral_ratios([method]) for method in acoustics.RATIO_METHODS),
    *(
        group(family)
        for family in ("dsd", "fft")
        for group in (acoustics.shape, acoustics.maximum, acoustics.peaks)
    ),
    acoustics.statistics("pft", sample=True),
    acoustics.active_steps(),
)
_WEATHER_FEATURES = {
    "dew_point": humidity.add_dew_point_features,
    "precipitable_water": humidity.add_precipitable_water,
    "internal_rh": humidity.add_internal_rh_features,
}


def select_features(
    switch_on: Iterable[str] = (), switch_off: Iterable[str] = ()
) -> list[str]:
    """Return the 52 default features, adjusted by enabling or disabling `FEATURE_GROUPS`.

    Disabling `slopes` removes every slope. Disabling `internal_rh` also removes its slope.
    """
    enabled, disabled = set(switch_on), set(switch_off)
    if unknown := (enabled | disabled) - set(FEATURE_GROUPS):
        raise ValueError(
            f"unknown feature groups {sorted(unknown)}; use {list(FEATURE_GROUPS)}"
        )
    disabled |= set(DISABLED_BY_DEFAULT) - enabled
    if "slopes" in disabled:
        disabled.add("slp_slope")
    excluded = {name for group in disabled for name in FEATURE_GROUPS[group]}
    excluded |= {name + SLOPE_SUFFIX for name in excluded}
    return [
        name
        for names in FEATURE_GROUPS.values()
        for name in names
        if name not in excluded
    ]


DEFAULT_FEATURES = tuple(select_features())


def get_key_columns(observations: DataFrame) -> list[str]:
    """Return the columns that identify an observation and are kept alongside its features."""
    return [
        name
        for name in (*ROW_ID_COLUMNS, "device", "time")
        if name in observations.columns
    ]


def get_slope_source_columns(features: Sequence[str]) -> list[str]:
    """Return the source column of each slope feature."""
    return [
        name.removesuffix(SLOPE_SUFFIX)
        for name in features
        if name.endswith(SLOPE_SUFFIX)
    ]


def get_row_feature_columns(features: Sequence[str]) -> list[str]:
    """Return the row-level columns the features require, replacing slopes with their source columns."""
    return list(dict.fromkeys(name.removesuffix(SLOPE_SUFFIX) for name in features))


def add_row_features(
    observations: DataFrame,
    features: Sequence[str],
    curve: PlausibilityCurve | None = None,
) -> DataFrame:
    """Add the columns from `get_row_feature_columns`. Also supports streaming DataFrames.

    `rh` must be in percent. A feature may be an existing column, such as `swdw`, in which case its
    non-finite values become null. The plausibility feature is computed from `curve`.
    """
    required_cols = set(get_row_feature_columns(features))
    existing_cols = [
        name
        for name, dtype in observations.dtypes
        if name in required_cols and dtype == "double"
    ]
    df = observations.withColumns(
        {name: finite_or_null(name) for name in existing_cols}
    )
    groups = (
        group for group in _BIN_FEATURES if not required_cols.isdisjoint(group.names)
    )
    df = acoustics.add_bin_features(df, *groups)
    for group, transform in _WEATHER_FEATURES.items():
        if not required_cols.isdisjoint(FEATURE_GROUPS[group]):
            df = transform(df)
    if CURVE_FEATURE in required_cols:
        if curve is None:
            raise ValueError(
                f"{CURVE_FEATURE} needs a curve, either learnt from labels or stored"
            )
        df = curve.add_to(df)
    require_columns(df, get_row_feature_columns(features), "deriving these features")
    return df


def add_features(
    observations: DataFrame,
    features: Sequence[str] = DEFAULT_FEATURES,
    by_device: bool = True,
    rh_unit: str = humidity.DETECT,
    curve: PlausibilityCurve | None = None,
) -> DataFrame:
    """Validate the humidity units, convert `rh` to percent and add the features to every row.

    Row-level features are computed first, so bins the caller does not select are pruned before the
    only shuffle, which computes the slopes. If `by_device` is false, the slopes treat the whole
    table as one series.
    """
    df = add_row_features(
        humidity.standardize_humidity(observations, rh_unit), features, curve
    )
    slope_sources = get_slope_source_columns(features)
    if not slope_sources:
        return df
    id_cols = [name for name in ROW_ID_COLUMNS if name in df.columns]
    # Without ID columns, break timestamp ties by value so that reruns are deterministic.
    order = ["time", *(id_cols or slope_sources)]
    return add_rolling_slopes(df, slope_sources, ["device"] if by_device else [], order)


def build_model_inputs(
    observations: DataFrame,
    features: Sequence[str] = TRAINING_FEATURES,
    rh_unit: str = humidity.DETECT,
    curve: PlausibilityCurve | None = None,
) -> DataFrame:
    """Return the keys and features of the observations whose features are all finite.

    Slopes are computed before filtering. If the input already has every feature column (matched
    case-insensitively), the features are not recomputed.
    """
    dtypes = {name.lower(): dtype for name, dtype in observations.dtypes}
    if set(features) <= set(dtypes):
        string_cols = [name for name in features if dtypes[name] == "string"]
        features_df = observations.withColumns(
            {name: parse_number(name) for name in string_cols}
        )
    else:
        features_df = add_features(observations, features, rh_unit=rh_unit, curve=curve)
    inputs = features_df.select(*get_key_columns(observations), *features)
    return acoustics.filter_without_pushdown(inputs, all_finite(features))


def count_missing_features(
    observations: DataFrame, features: Sequence[str] = SCORING_FEATURES
) -> DataFrame:
    """For each feature, count the rows where it is null and those where it is the only null feature."""
    null_count_sql = " + ".join(f"int({name} is null)" for name in features)
    count_exprs = (
        f"""struct(
            count(*) as total_rows,
            count_if({name} is null) as null_rows,
            count_if({name} is null and gaps = 1) as only_null_rows) as {name}"""
        for name in features
    )
    return (
        add_features(observations, features)
        .selectExpr(*features, f"{null_count_sql} as gaps")
        .selectExpr(*count_exprs)
        .unpivot([], list(features), "feature", "counts")
        .select("feature", "counts.*")
    )
