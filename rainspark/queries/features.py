"""Feature queries over the merged history. Each returns one row per observation unless noted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rainspark.operators import acoustics, humidity, layout
from rainspark.operators.trends import SLOPE_SUFFIX, add_rolling_slopes
from rainspark.plans import features
from rainspark.queries.history import load_history
from rainspark.schemas import BIN_COLUMNS
from rainspark.sources.tables import load_table

_KEY_COLUMNS = ("row_id", "device", "time")


def _compute_bin_features(
    spark: SparkSession, folder: str, *groups: acoustics.BinFeatures
) -> DataFrame:
    feature_cols = [name for group in groups for name in group.names]
    return acoustics.add_bin_features(load_history(spark, folder), *groups).select(
        "row_id", *feature_cols
    )


def _load_history_with_rh_percent(spark: SparkSession, folder: str) -> DataFrame:
    return humidity.to_percent(load_history(spark, folder), {"rh": humidity.DETECT})


def _compute_slopes(spark: SparkSession, folder: str, by: Sequence[str]) -> DataFrame:
    value_cols = ["slp", "swdw", "internal_rh_ratio", "rh"]
    observations_df = humidity.add_internal_rh_features(
        _load_history_with_rh_percent(spark, folder)
    )
    slopes_df = add_rolling_slopes(
        observations_df, value_cols, by, order=["time", "row_id"]
    )
    return slopes_df.select(
        *_KEY_COLUMNS, *(name + SLOPE_SUFFIX for name in value_cols)
    )


def pack_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the 100 numbered bin columns into three array columns."""
    return layout.pack_bins(load_history(spark, folder)).select(
        *_KEY_COLUMNS, *BIN_COLUMNS
    )


def weighted_dsd(spark: SparkSession, folder: str) -> DataFrame:
    """Weight each drop-size distribution (DSD) bin by its energy and sum the weighted bins."""
    weighted_df = acoustics.add_weighted_dsd(load_history(spark, folder))
    return weighted_df.select("row_id", *features.FEATURE_GROUPS["weighted_dsd"])


def energy_to_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Map each observation's mean drop energy to a bin index."""
    mean_drop_df = acoustics.add_mean_drop(load_history(spark, folder))
    return mean_drop_df.select("row_id", "drops", "mean_energy", "energy_bin")


def bin_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the skewness and kurtosis of the DSD and FFT bins."""
    return _compute_bin_features(
        spark, folder, acoustics.shape("dsd"), acoustics.shape("fft")
    )


def bin_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the max, mean, min and standard deviation of the DSD and FFT bins."""
    bin_cols = ("dsd", "fft")
    stat_cols = [
        f"{bin_col}_{stat}"
        for bin_col in bin_cols
        for stat in ("max", "mean", "min", "std")
    ]
    stats_df = _compute_bin_features(
        spark, folder, *map(acoustics.statistics, bin_cols)
    )
    return stats_df.select("row_id", *stat_cols)


def band_integrals(spark: SparkSession, folder: str) -> DataFrame:
    """Integrate the low- and high-frequency halves of the FFT spectrum."""
    return _compute_bin_features(spark, folder, acoustics.band_integrals())


def spectral_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Compute two ratios that measure how much of the spectrum is in the rain frequency band."""
    return _compute_bin_features(spark, folder, acoustics.spectral_ratios())


def peak_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the peaks in the DSD and FFT bins."""
    return _compute_bin_features(
        spark, folder, acoustics.peaks("dsd"), acoustics.peaks("fft")
    )


def pft_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce the 30-step sub-minute PFT series to five summary statistics."""
    summary_df = acoustics.summarize_pft(load_history(spark, folder))
    return summary_df.select(*_KEY_COLUMNS, *features.FEATURE_GROUPS["pft_summary"])


def rh_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Convert relative humidity to percent. Raises if the table's units are implausible."""
    standardized_df = humidity.standardize_humidity(load_history(spark, folder))
    return standardized_df.select("row_id", "rh", "rh_u21")


def rh_units_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per device with its inferred humidity unit and a validity flag."""
    return humidity.detect_humidity_units_by_device(load_history(spark, folder))


def dew_point_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the difference and ratio between air temperature and dew point."""
    dew_point_df = humidity.add_dew_point_features(load_history(spark, folder))
    return dew_point_df.select("row_id", *features.FEATURE_GROUPS["dew_point"])


def internal_rh_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the difference and ratio between ambient humidity and humidity inside the housing."""
    feature_cols = features.FEATURE_GROUPS["internal_rh"]
    return features.add_features(load_history(spark, folder), feature_cols).select(
        "row_id", *feature_cols
    )


def mixed_fleet_rh_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute internal humidity features per weather reading, for both hardware generations."""
    return humidity.compute_mixed_fleet_rh_features(
        load_table(spark, folder, "calibrated"),
        load_table(spark, folder, "internal_rh"),
    )


def precipitable_water(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate precipitable water from air temperature and humidity."""
    estimates_df = humidity.add_precipitable_water(
        _load_history_with_rh_percent(spark, folder)
    )
    return estimates_df.select("row_id", "precipitable_water")


def rolling_slope(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-device rolling slopes of pressure, irradiance, humidity ratio and humidity."""
    return _compute_slopes(spark, folder, by=["device"])


def rolling_slope_global(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the `rolling_slope` features over the whole table as a single time series."""
    return _compute_slopes(spark, folder, by=[])


def engineered_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return humidity in percent and the 52 default DSD, acoustic, weather and trend features."""
    features_df = features.add_features(load_history(spark, folder))
    return features_df.selectExpr(*_KEY_COLUMNS, "rh", *features.DEFAULT_FEATURES)


def model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten training features, dropping observations where any is null."""
    return features.build_model_inputs(load_history(spark, folder))


def feature_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per scoring feature, counting observations not scored because it is null."""
    return features.count_missing_features(load_history(spark, folder))
