"""Write a deliberately corrupted copy of the fleet tables. All corruption is synthetic test data.

The copy has null keys, NaN and infinities in every measure, duplicate rows, and skew: a hot device
with about a third of the rows and a hot timestamp. Corruption is deterministic per id, so rows with
the same id remain duplicates.
"""

import duckdb
from pyspark.sql.types import DoubleType, StructField

from rainspark.schemas import ALL_BIN_COLUMNS, TABLE_SCHEMAS

HOT_DEVICE = "RS2A0000000"
HOT_TIMESTAMP_SQL = "timestamptz '2022-11-04 08:00:00+00'"

_UNMODIFIED_TABLES = ("sites", "study_devices")
_PRESERVED_KEY_TABLES = ("hourly_weather", "gauge_hourly")


def _hash_bucket_sql(table: str, salt: str, num_buckets: int) -> str:
    columns = TABLE_SCHEMAS[table].names
    row_key = (
        columns[0] if columns[0].endswith("_id") else "concat(device, epoch_us(time))"
    )
    return f"md5_number_lower(concat({row_key}, '{salt}')) % {num_buckets}"


def _corrupt_column_sql(table: str, field: StructField) -> str:
    quoted_name = f'"{field.name}"'
    if isinstance(field.dataType, DoubleType):
        bucket = _hash_bucket_sql(
            table, field.name, 2000 if field.name in ALL_BIN_COLUMNS else 120
        )
        edge_values = ("null", "'nan'", "'inf'", "'-inf'", "0", "-2.5")
        cases = " ".join(
            f"when {i} then {value}::double" for i, value in enumerate(edge_values)
        )
        return f"case {bucket} {cases} else {quoted_name} end"
    if table in _PRESERVED_KEY_TABLES or field.name not in ("device", "time"):
        return quoted_name
    skew_bucket = _hash_bucket_sql(table, "crowd", 100)
    null_bucket = _hash_bucket_sql(table, field.name, 50)
    if field.name == "device":
        return f"if({null_bucket} = 0, null, if({skew_bucket} < 30, '{HOT_DEVICE}', device))"
    return f"if({null_bucket} = 0, null, if({skew_bucket} < 12, {HOT_TIMESTAMP_SQL}, time))"


def write_corrupted_copy(source_dir: str, target_dir: str) -> None:
    with duckdb.connect() as conn:
        for table, schema in TABLE_SCHEMAS.items():
            query = f"from '{source_dir}/{table}.parquet'"
            if table not in _UNMODIFIED_TABLES:
                columns = [
                    f'{_corrupt_column_sql(table, field)} as "{field.name}"'
                    for field in schema
                ]
                max_copies = 1 if table == "hourly_weather" else 25
                repeat_expr = f"unnest(range(if({_hash_bucket_sql(table, 'copy', 150)} = 0, {max_copies}, 1)))"
                if table == "merged_history":
                    columns[0] = "row_id + 10000000 * repeat as row_id"
                query = f"select {', '.join(columns)} from (select *, {repeat_expr} as repeat {query})"
            conn.execute(f"copy ({query}) to '{target_dir}/{table}.parquet'")
