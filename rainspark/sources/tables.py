"""Read and write whole tables as CSV or Parquet."""

from collections.abc import Callable, Mapping, Sequence
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode
from pyspark.sql.types import StringType, StructField, StructType

from rainspark.functions.clock import PRECISE_TIMESTAMP_OPTIONS
from rainspark.operators.layout import unpack_bins
from rainspark.schemas import COLUMN_TYPES
from rainspark.session import create_local_dataframe, stage_as_parquet
from rainspark.sources.delimited import CSV_DIALECT, CsvReader, Extent, parse_times
from rainspark.sources.lines import with_first_line
from rainspark.sources.listing import list_files
from rainspark.sources.nanoseconds import read_parquet
from rainspark.sources.storage import StoragePath, literal_path

FORMATS = ("csv", "parquet")
MAX_COLUMNS = 20_480

# CSV options that preserve microseconds, whitespace and embedded line breaks.
_LOSSLESS_CSV = {
    **CSV_DIALECT,
    **PRECISE_TIMESTAMP_OPTIONS,
    "lineSep": "\n",
    "multiLine": "true",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FORMAT_OPTIONS = {"csv": _LOSSLESS_CSV, "parquet": {}}
_TABLE_FILES = ("part-*", "_SUCCESS", "_temporary")
# Non-data files left by Hadoop writers: checksums, the success marker and uncommitted task attempts.
_WRITER_METADATA_PATTERN = r"(^|/)(\.[^/]*\.crc$|_SUCCESS$|_temporary/)"


def _validate_format(format: str) -> None:
    if format not in FORMATS:
        raise ValueError(f"unknown format {format!r}; choose from {', '.join(FORMATS)}")


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load `<folder>/<name>.parquet`, which may be a single file or a folder of files."""
    return spark.read.parquet(literal_path(f"{folder}/{name}.parquet"))


def read_csv_files(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    where: Callable[[Column], Column] | None = None,
    **options: str,
) -> DataFrame:
    """Read a CSV file or a folder of CSV files, matching columns by header name.

    Each row includes its source file's `path`. `where` filters files by relative path; by default
    all files are read except Spark's writer metadata. Without a `schema`, the union of all header
    columns is read, using the declared type for known columns and string for the rest. `options`
    are Spark CSV options. `time` and `ref_time` are parsed as UTC timestamps, or null if invalid.
    """
    source = StoragePath(spark, path)
    if not source.exists():
        raise FileNotFoundError(f"there is nothing at {path}")
    if source.is_folder():
        root, files_df = path, list_files(spark, path)
    else:
        root, file_name = source.qualified.rsplit("/", 1)
        files_df = create_local_dataframe(
            spark, [(file_name, source.size())], "path string, size_bytes bigint"
        )
    if where:
        files_df = files_df.where(where(col("path")))
    else:
        files_df = files_df.where(~col("path").rlike(_WRITER_METADATA_PATTERN))
    reader = CsvReader(options)
    files_df = stage_as_parquet(
        with_first_line(files_df, root, reader.format), "headers"
    )
    extent = Extent(*files_df.agg(*reader.extent()).first())
    schema = schema or _infer_schema_from_column_names(
        files_df, reader.split("first_line", extent.width)
    )
    return parse_times(reader.read(files_df, root, schema, extent))


def _infer_schema_from_column_names(files_df: DataFrame, header: Column) -> StructType:
    columns = (
        files_df.select(posexplode(header).alias("position", "name"))
        .where(col("name") != "")
        .groupBy("name")
        .agg(F.min("position").alias("position"))
        .orderBy("position", "name")
        .take(MAX_COLUMNS + 1)
    )
    if len(columns) > MAX_COLUMNS:
        raise ValueError(f"the headers name over {MAX_COLUMNS} columns; pass a schema")
    return StructType(
        [StructField(name, COLUMN_TYPES.get(name, StringType())) for name, _ in columns]
    )


def read_table(
    spark: SparkSession, path: str, format: str = "csv", **options: str
) -> DataFrame:
    """Read any CSV or Parquet file or folder, parsing `time` and `ref_time` as UTC timestamps."""
    _validate_format(format)
    if format == "parquet":
        return parse_times(read_parquet(spark, path, options))
    df = read_csv_files(spark, path, **options)
    return df.toDF("_file", *df.columns[1:]).drop("_file")


def write_table(
    df: DataFrame,
    target: str,
    format: str = "parquet",
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the table at `target` and return a DataFrame that reads the written files.

    CSV output has a header and one column per bin. A failed write leaves the previous output
    intact. Raises if `target` contains anything other than table files, or if `df` reads from it.
    """
    _validate_format(format)
    spark = df.sparkSession
    target_path = StoragePath(spark, target)
    if target_path.exists():
        target_path.require_only(
            [*_TABLE_FILES, *(f"{name}=*" for name in partition_by)]
        )
        input_paths = (unquote(urlparse(uri).path) for uri in df.inputFiles())
        if any(
            input_path.startswith(f"{target_path.path_on_host}/")
            for input_path in input_paths
        ):
            raise ValueError(
                f"will not replace {target}: the new rows are read from it"
            )
    if format == "csv":
        df = unpack_bins(df)
    options = {**_FORMAT_OPTIONS[format], **(options or {})}
    with target_path.replacement() as staging_path:
        df.write.save(
            staging_path, format, partitionBy=list(partition_by) or None, **options
        )
    return spark.read.load(literal_path(target), format, df.schema, **options)
