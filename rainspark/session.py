"""Spark session configuration and shared scratch storage for intermediate data."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rainspark.sources.storage import temporary_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}
# For jobs that read bin columns. HotSpot does not JIT-compile methods above 8,000 bytes, which
# makes whole-stage codegen over a hundred bins about eight times slower. These settings split such
# operators into separate short methods. They do not affect results, but they also disable
# whole-stage codegen for the health report's joins.
WIDE_ROW_SETTINGS = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.maxFields": "29",
}

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and resources come from `spark-submit`."""
    merged_settings = {**_DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a `with` block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, setting it as the checkpoint directory if needed.

    On a cluster it must be configured in `spark.checkpoint.dir`. In local mode it defaults to a
    temporary folder that is deleted when the process exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="rainspark-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{_scratch_folder.get() or ensure_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Place the block's scratch paths in a temporary folder that is deleted on exit.

    Use this for jobs that write their results before returning. Scratch data created outside a
    scope is retained, since the returned DataFrames may still read it.
    """
    with temporary_folder(spark, ensure_shared_folder(spark)) as folder:
        token = _scratch_folder.set(folder)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    ensure_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize a DataFrame as Parquet, giving later steps column pruning and size statistics."""
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it is held in the JVM and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
