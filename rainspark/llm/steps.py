"""Building blocks of operators that take several passes over a corpus."""

from collections.abc import Callable
from functools import wraps
from typing import Concatenate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rainspark.operators.joins import lookup_join
from rainspark.session import new_scratch_path, scratch_scope, temporary_settings

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BITSET_WORDS = 1 << 20


def text_or_empty(column: str | Column = "text") -> Column:
    """The text, with null read as empty."""
    return coalesce(column, lit(""))


def _materialize_parquet(
    frame: DataFrame, path: str, dictionary: bool = True
) -> DataFrame:
    spark = frame.sparkSession
    writer = frame.write.option("parquet.enable.dictionary", dictionary)
    with temporary_settings(spark, {_SHUFFLE_CLEANUP_CONF_KEY: "true"}):
        writer.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def store(frame: DataFrame, name: str, dictionary: bool = True) -> DataFrame:
    """Compute a table into the shared folder, and free the shuffle files that led to it.

    A table of hashes is written faster without Parquet's `dictionary` encoding.
    """
    return _materialize_parquet(
        frame, new_scratch_path(frame.sparkSession, name), dictionary
    )


def stores_result[**P](
    operator: Callable[Concatenate[DataFrame, P], DataFrame],
) -> Callable[Concatenate[DataFrame, P], DataFrame]:
    """Store what an operator returns, and then remove the tables that it stored on the way."""

    @wraps(operator)
    def run(frame: DataFrame, *args: P.args, **options: P.kwargs) -> DataFrame:
        target = new_scratch_path(frame.sparkSession, operator.__name__.strip("_"))
        with scratch_scope(frame.sparkSession):
            return _materialize_parquet(operator(frame, *args, **options), target)

    return run


def bounded_sample(frame: DataFrame, key: Column, total: int, most: int) -> DataFrame:
    """At most `most` of a table's `total` rows, drawn evenly and repeatably by a hash of `key`."""
    lot = pmod(xxhash64(key), lit(max(total, 1)))
    return frame.where(lot < most).orderBy(lot, key).limit(most)


def prefilter_by_keys(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose `key` is not in the stored table `wanted`, without a shuffle.

    The keys are hashed into a bit set of at most `_MOST_FILTER_WORDS`, which every task receives.
    No wanted row is lost, and the join that follows removes the others.
    """
    words = min(wanted.count() // 4 + 1, _MAX_BITSET_WORDS)
    slot = f"pmod(xxhash64({key}), {64 * words})"
    marks = wanted.selectExpr(
        f"{slot} div 64 as word", f"shiftleft(1L, int({slot} % 64)) as bits"
    )
    blank = wanted.sparkSession.range(words).selectExpr("id", "0L")
    by_word = marks.union(blank).groupBy("word").agg(bit_or("bits").alias("bits"))
    bit_set = by_word.agg(
        sort_array(collect_list(struct("word", "bits")))["bits"]
    ).scalar()
    word = get(bit_set, expr(f"int({slot} div 64)"))
    return rows.where(bit_get(word, expr(f"int({slot} % 64)")) == 1)


def assign_tiles(
    rows: DataFrame, group: str, member: str, block_rows: int
) -> DataFrame:
    """Cut the comparison of each group's two sides into tiles of bounded size.

    The boolean `is_left` gives a row's side. Each side is split into blocks of about `block_rows`
    by a hash of `member`, and a row is repeated for every `tile` of its block, so that a left and
    a right row of one group meet in exactly one tile. Groups with an empty side need no tile.
    """
    is_left = col("is_left")
    grids = rows.groupBy(group).agg(
        ceil(count_if(is_left) / block_rows).alias("left_blocks"),
        ceil(count_if(~is_left) / block_rows).alias("right_blocks"),
    )
    height = col("left_blocks")
    width = col("right_blocks")
    row, column = (pmod(xxhash64(member), blocks) for blocks in (height, width))
    tiles = when(is_left, sequence(row * width, row * width + width - 1)).otherwise(
        sequence(column, height * width - 1, width)
    )
    dealt = lookup_join(rows, grids.where(height * width > 0), [group], "inner")
    return dealt.select(*rows.columns, explode(tiles).alias("tile"))
