"""The bin layout of a sound record and the declared schema of every table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIN_COUNTS = {"dsd": 32, "fft": 38, "pft": 30}
BIN_COLUMNS = {
    family: tuple(f"{family}{i}" for i in range(size))
    for family, size in BIN_COUNTS.items()
}
ALL_BIN_COLUMNS = tuple(name for names in BIN_COLUMNS.values() for name in names)

READING_KEY = ("device", "time")
TIME_COLUMNS = ("time", "ref_time")
WEATHER_COLUMNS = ("tair", "tdew", "rh", "swdw", "slp")
# Humidity inside the housing, as the older and the newer hardware name it.
INTERNAL_RH_COLUMNS = ("rh_u21", "spec_rh_1")
SENSORS = ("p", "rh", "temp", "therm_temp", "pres_temp", "press_3")


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _double_fields(*names: str) -> list[StructField]:
    return _fields(DoubleType(), *names)


def _string_fields(*names: str) -> list[StructField]:
    return _fields(StringType(), *names)


_MESSAGE_ID_FIELDS = _fields(LongType(), "msg_id")
_READING_KEY_FIELDS = _fields(TimestampType(), "time") + _string_fields("device")
_CALIBRATED_FIELDS = (
    _READING_KEY_FIELDS
    + _fields(TimestampType(), "ref_time")
    + _double_fields(*WEATHER_COLUMNS)
)

# The CSV chunks of a delivery, in the order in which a file name is tried against the feeds.
FEED_SCHEMAS = {
    "calibrated": StructType(_CALIBRATED_FIELDS),
    "dsd_raw": StructType(_READING_KEY_FIELDS + _double_fields(*ALL_BIN_COLUMNS)),
    "internal": StructType(_READING_KEY_FIELDS + _double_fields(*INTERNAL_RH_COLUMNS)),
}

TABLE_SCHEMAS = {
    "calibrated": StructType(_MESSAGE_ID_FIELDS + FEED_SCHEMAS["calibrated"].fields),
    "dsd_raw": StructType(_MESSAGE_ID_FIELDS + FEED_SCHEMAS["dsd_raw"].fields),
    "internal_rh": StructType(_MESSAGE_ID_FIELDS + FEED_SCHEMAS["internal"].fields),
    "merged_history": StructType(
        _fields(LongType(), "row_id")
        + _CALIBRATED_FIELDS
        + _double_fields(*ALL_BIN_COLUMNS, "rh_u21")
    ),
    "rain_labels": StructType(_READING_KEY_FIELDS + _double_fields("label")),
    "raw_readings": StructType(
        _READING_KEY_FIELDS + _string_fields("location") + _double_fields(*SENSORS)
    ),
    "device_health": StructType(
        _READING_KEY_FIELDS
        + _string_fields("location", "fw")
        + _double_fields("batt_current", "batt_pct", "batt_volt")
        + _fields(IntegerType(), "reset")
    ),
    "hourly_weather": StructType(
        _READING_KEY_FIELDS
        + _string_fields("precip_version", "precip_classifier_version")
        + _double_fields("precip", "wind_speed_max", "tair", "rh", "p", "swdw")
    ),
    "gauge_hourly": StructType(
        _READING_KEY_FIELDS
        + _string_fields("site_id")
        + _double_fields("precip", "ref_precip", "avg_dsd_sum")
    ),
    "sites": StructType(_string_fields("id", "name", "country")),
    "study_devices": StructType(
        _string_fields("device") + _fields(BooleanType(), "excluded")
    ),
}

# Hand-made replacements for delivered lines that have no readable time.
REPAIRS_SCHEMA = StructType(
    _fields(LongType(), "repair_id")
    + _fields(TimestampType(), "submitted")
    + _string_fields("path")
    + _fields(LongType(), "line_no")
    + _string_fields("line")
)

# A name has the same type in every table, so files without a schema can be typed by name.
COLUMN_TYPES = {
    field.name: field.dataType for schema in TABLE_SCHEMAS.values() for field in schema
}


def require_columns(frame: DataFrame, names: Iterable[str], purpose: str) -> None:
    """Refuse a table that lacks any of `names`, before a job is started on it."""
    present = set(frame.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(
            f"{purpose} needs columns that the table lacks: {', '.join(missing)}"
        )
