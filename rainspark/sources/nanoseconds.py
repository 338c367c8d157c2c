"""Read Parquet files with nanosecond timestamps, which pandas writes and Spark rejects."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_intersect, expr, lit

from rainspark.functions.values import quoted
from rainspark.session import (
    create_local_dataframe,
    stage_as_parquet,
    temporary_settings,
)
from rainspark.sources.listing import open_storage
from rainspark.sources.storage import literal_path

NANOS_AS_LONG_KEY = "spark.sql.legacy.parquet.nanosAsLong"


def read_parquet(
    spark: SparkSession, path: str, options: Mapping[str, str]
) -> DataFrame:
    """Read a Parquet file or folder, flooring nanosecond timestamps to microseconds.

    Those without a time zone are treated as UTC. Spark can only read such files while
    `NANOS_AS_LONG_KEY` is enabled. If the session has it disabled, the data is converted once and
    staged in the shared folder.
    """

    def scan() -> DataFrame:
        return spark.read.options(**options).parquet(literal_path(path))

    if spark.conf.get(NANOS_AS_LONG_KEY).lower() == "true":
        return _convert_nanosecond_columns(scan())
    try:
        return scan()
    except AnalysisException as exc:
        if exc.getCondition() != "PARQUET_TYPE_ILLEGAL":
            raise
    with temporary_settings(spark, {NANOS_AS_LONG_KEY: "true"}):
        return stage_as_parquet(_convert_nanosecond_columns(scan()), "microseconds")


def _convert_nanosecond_columns(df: DataFrame) -> DataFrame:
    """Convert the columns that the Parquet footers declare as nanosecond timestamps."""
    files_df = create_local_dataframe(
        df.sparkSession, [(uri,) for uri in df.inputFiles()], "uri string"
    )
    # Arrow also reports legacy INT96 timestamps as nanoseconds, but Spark does not read them as bigint.
    bigint_columns = lit([name for name, dtype in df.dtypes if dtype == "bigint"]).cast(
        "array<string>"
    )
    nanos_columns_df = files_df.mapInArrow(
        _find_nanosecond_columns, "names array<string>"
    )
    column_sets = (
        nanos_columns_df.select(array_intersect("names", bigint_columns))
        .distinct()
        .take(2)
    )
    if len(column_sets) > 1:
        raise ValueError(
            "the files differ in the unit of their times; read each kind by itself"
        )
    return df.withColumns(
        {name: _nanos_to_timestamp(name) for (names,) in column_sets for name in names}
    )


def _find_nanosecond_columns(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def read_nanos_columns(uri: str) -> list[str]:
        filesystem, path = open_storage(uri)
        schema = pq.read_schema(path, filesystem=filesystem)
        timestamp_fields = (
            field for field in schema if pa.types.is_timestamp(field.type)
        )
        return sorted(
            field.name for field in timestamp_fields if field.type.unit == "ns"
        )

    for batch in batches:
        columns_per_file = [read_nanos_columns(uri) for uri in batch["uri"].to_pylist()]
        yield pa.record_batch(
            {"names": pa.array(columns_per_file, pa.list_(pa.string()))}
        )


def _nanos_to_timestamp(column: str) -> Column:
    nanoseconds = quoted(column)
    return expr(
        f"timestamp_micros({nanoseconds} div 1000 - int({nanoseconds} % 1000 < 0))"
    )
