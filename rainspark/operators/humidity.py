"""Humidity unit conversion and features derived from humidity and temperature.

Devices report relative humidity as a fraction or a percentage, and only the value range shows
which. A wrong unit would silently corrupt every prediction, so implausible input is rejected.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, struct, when

from rainspark.functions.values import ColumnOrName, finite_or_null, safe_divide
from rainspark.functions.weather import precipitable_water
from rainspark.operators.asof import add_asof_matches
from rainspark.operators.joins import lookup_join
from rainspark.schemas import INTERNAL_RH_COLUMNS, require_columns

UNITLESS = "unitless"
PERCENT = "percent"
DETECT = "detect"
MISSING, INVALID = "missing", "invalid"

# Fractions are at most 1 and percentages at most 100. A maximum in (1, 2] is ambiguous.
FRACTION_LIMIT = 1
AMBIGUOUS_LIMIT = 2
PERCENT_LIMIT = 100


class HumidityUnitError(ValueError):
    """Raised when a humidity column's values are inconsistent with its unit."""


def _resolve_unit(max_value: Column, declared_unit: str) -> Column:
    """Resolve a column's unit from its maximum value, or return `missing` or `invalid`."""
    unit = when(max_value.isNull(), MISSING)
    if declared_unit == PERCENT:
        unit = unit.when(max_value > FRACTION_LIMIT, PERCENT)
    elif declared_unit == UNITLESS:
        unit = unit.when(max_value <= FRACTION_LIMIT, UNITLESS)
    elif declared_unit == DETECT:
        unit = unit.when(max_value <= FRACTION_LIMIT, UNITLESS)
        unit = unit.when(
            (max_value > AMBIGUOUS_LIMIT) & (max_value <= PERCENT_LIMIT), PERCENT
        )
    else:
        raise ValueError(
            f"unknown humidity unit {declared_unit!r}; use {(UNITLESS, PERCENT, DETECT)}"
        )
    return unit.otherwise(INVALID)


def column_to_percent(col_name: str, unit: str) -> Column:
    """Convert a humidity column with a known unit to percent. Non-finite values become null."""
    scale_factors = {UNITLESS: 100.0, PERCENT: 1.0}
    if unit not in scale_factors:
        raise ValueError(f"unknown humidity unit {unit!r}; use {UNITLESS} or {PERCENT}")
    return finite_or_null(col_name) * scale_factors[unit]


def to_percent(frame: DataFrame, units: Mapping[str, str]) -> DataFrame:
    """Validate the given columns against their units and convert them to percent.

    A unit is `unitless`, `percent`, or `detect` to infer it from the column's maximum. One
    aggregation over these columns runs eagerly, so invalid input fails before any further work.
    """
    unit_checks = (
        struct(
            F.max(finite_or_null(name)),
            _resolve_unit(F.max(finite_or_null(name)), declared_unit),
        ).alias(name)
        for name, declared_unit in units.items()
    )
    converted_cols = {}
    for name, (max_value, unit) in frame.agg(*unit_checks).first().asDict().items():
        if unit == INVALID:
            raise HumidityUnitError(
                f"the greatest {name} is {max_value}, which is implausible (unit: {units[name]})"
            )
        converted_cols[name] = column_to_percent(
            name, PERCENT if unit == MISSING else unit
        )
    return frame.withColumns(converted_cols)


def standardize_humidity(frame: DataFrame, rh_unit: str = DETECT) -> DataFrame:
    """Convert `rh` to percent and validate that internal humidity is already in percent."""
    expected_units = {"rh": rh_unit, **dict.fromkeys(INTERNAL_RH_COLUMNS, PERCENT)}
    units = {
        name: unit for name, unit in expected_units.items() if name in frame.columns
    }
    return to_percent(frame, units) if units else frame


def detect_humidity_units_by_device(observations: DataFrame) -> DataFrame:
    """Run the unit checks per device and return the results instead of raising."""
    internal_cols = [
        name for name in INTERNAL_RH_COLUMNS if name in observations.columns
    ]
    max_exprs = {
        f"max_{name}": F.max(finite_or_null(name)) for name in ("rh", *internal_cols)
    }
    unit, mean = col("rh_unit"), col("mean_rh")
    is_valid = unit != INVALID
    for name in internal_cols:
        is_valid &= _resolve_unit(col(f"max_{name}"), PERCENT) != INVALID
    mean_percent = when(unit == UNITLESS, mean * 100).when(unit == PERCENT, mean)
    return (
        observations.groupBy("device")
        .agg(
            count("*").alias("readings"),
            *(expr.alias(name) for name, expr in max_exprs.items()),
            avg(finite_or_null("rh")).alias("mean_rh"),
        )
        .withColumn("rh_unit", _resolve_unit(col("max_rh"), DETECT))
        .withColumns({"mean_rh_percent": mean_percent, "ok": is_valid})
        .drop("mean_rh")
    )


def add_dew_point_features(frame: DataFrame) -> DataFrame:
    """Add the difference and the ratio of air temperature and dew point."""
    require_columns(
        frame, ["tair", "tdew"], "relating air temperature to the dew point"
    )
    air_temp = finite_or_null("tair")
    dew_point = finite_or_null("tdew")
    return frame.withColumns(
        {
            "dew_temp_difference": finite_or_null(air_temp - dew_point),
            "dew_temp_ratio": safe_divide(air_temp, dew_point),
        }
    )


def add_precipitable_water(frame: DataFrame) -> DataFrame:
    """Add estimated precipitable water, in cm. `rh` must be in percent."""
    require_columns(frame, ["tair", "rh"], "estimating precipitable water")
    return frame.withColumn("precipitable_water", precipitable_water("tair", "rh"))


def get_internal_rh_column(frame: DataFrame) -> str:
    """Return the name of the internal humidity column, which identifies the hardware generation."""
    present_cols = [name for name in INTERNAL_RH_COLUMNS if name in frame.columns]
    if len(present_cols) != 1:
        found = (
            "both; unify them if this is a mixed fleet" if present_cols else "neither"
        )
        raise ValueError(
            f"expected one of {' and '.join(INTERNAL_RH_COLUMNS)}, but the table has {found}"
        )
    return present_cols[0]


def _internal_rh_expressions(internal_col: ColumnOrName) -> dict[str, Column]:
    ambient_rh = finite_or_null("rh")
    internal_rh = finite_or_null(internal_col)
    return {
        "internal_rh_delta": finite_or_null(ambient_rh - internal_rh),
        "internal_rh_ratio": safe_divide(ambient_rh, internal_rh),
    }


def add_internal_rh_features(frame: DataFrame) -> DataFrame:
    """Add the difference and the ratio of ambient and internal humidity. Both must be in percent."""
    return frame.withColumns(_internal_rh_expressions(get_internal_rh_column(frame)))


def coalesce_internal_rh(frame: DataFrame) -> DataFrame:
    """Coalesce a mixed fleet's two internal humidity columns into `rh_u21`, which takes precedence."""
    old_col, new_col = INTERNAL_RH_COLUMNS
    if not {old_col, new_col} <= set(frame.columns):
        return frame
    return frame.withColumn(
        old_col, coalesce(finite_or_null(old_col), finite_or_null(new_col))
    ).drop(new_col)


def compute_mixed_fleet_rh_features(
    calibrated: DataFrame, internal: DataFrame
) -> DataFrame:
    """Compute internal humidity features per distinct reading, based on each device's hardware.

    `internal_column` names the only column the device has ever populated. Devices labelled `both`
    or `none` have no reliable internal humidity and get null features.
    """
    old_col, new_col = INTERNAL_RH_COLUMNS
    uses_old = count(finite_or_null(old_col)) > 0
    uses_new = count(finite_or_null(new_col)) > 0
    populated_col = (
        when(uses_old & uses_new, "both")
        .when(uses_old, old_col)
        .when(uses_new, new_col)
    )
    device_hardware = internal.groupBy("device").agg(
        populated_col.alias("internal_column")
    )

    readings = to_percent(
        calibrated.select("msg_id", "time", "device", "rh"), {"rh": DETECT}
    )
    candidates = internal.select("time", "device", "msg_id", *INTERNAL_RH_COLUMNS)
    matched = add_asof_matches(readings, {"internal": candidates}).distinct()

    source_col = col("internal_column")
    match = col("internal")
    internal_rh = when(source_col == old_col, match[old_col]).when(
        source_col == new_col, match[new_col]
    )
    return (
        lookup_join(matched, device_hardware, ["device"])
        .fillna({"internal_column": "none"})
        .withColumn("internal_value", finite_or_null(internal_rh))
        .withColumns(_internal_rh_expressions("internal_value"))
        .drop("time", "rh", "internal")
    )
