"""The migration job: consolidate history files written by other tools into one store, in UTC."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif

from rainspark.operators.layout import pack_bins, union_by_name
from rainspark.plans.ingest import open_history
from rainspark.session import stage_as_parquet
from rainspark.sources.store import get_distinct_days
from rainspark.sources.tables import read_table


@dataclass(frozen=True)
class HistoryFiles:
    """Path, format and reader options of a file or folder with one column per bin."""

    path: str
    format: str
    options: Mapping[str, str] = field(default_factory=dict)


def import_history(
    spark: SparkSession, sources: Mapping[str, HistoryFiles], store: str
) -> DataFrame:
    """Append the sources' rows to the store's history as one batch, and return the full history.

    Columns are matched by name, and `form` records each row's source. NaN values and empty device
    strings become null. Duplicate rows are kept, but only as many times as they occur in the
    files, so re-importing the same files is a no-op.
    """
    source_dfs = (
        pack_bins(
            read_table(spark, source.path, source.format, **source.options)
        ).withColumns({"form": lit(source_name), "device": nullif("device", lit(""))})
        for source_name, source in sources.items()
    )
    imported_df = union_by_name(source_dfs)
    history = open_history(spark, store)
    if history.table.exists():
        imported_df = stage_as_parquet(imported_df, "imported")
        stored_df = union_by_name(
            [imported_df.limit(0), history.table.read(get_distinct_days(imported_df))]
        )
        imported_df = imported_df.exceptAll(stored_df.select(*imported_df.columns))
    history.table.append(imported_df)
    return history.read()
