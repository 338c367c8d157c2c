"""A global ordering of corpus words by ascending frequency, built with DataFrame operations."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    lit,
    log2,
    lower,
    replace,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from rainspark.llm.steps import store
from rainspark.session import temporary_settings

_HASH_BITS = 56
# Token sets are deduplicated, so no word makes up more than about this share of a long line.
_MAX_FREQUENCY_SHARE = 1 / 256
# While counting, each task keeps up to 2^20 counters in a vectorized hash map and lowercases with
# JVM rules instead of ICU. Counts only affect the ordering, and any ordering gives the same matches.
_FAST_AGGREGATION_CONF = {
    "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20",
    "spark.sql.icu.caseMappings.enabled": "false",
}


def plain(text: Column) -> Column:
    """Normalize text by lowercasing it and replacing tabs and carriage returns with spaces."""
    replaced = replace(replace(text, lit("\t"), lit(" ")), lit("\r"), lit(" "))
    return lower(
        when(text.contains("\t") | text.contains("\r"), replaced).otherwise(text)
    )


def split_words(line: Column) -> Column:
    """Split a line normalized by `plain` into words."""
    return array_remove(split(line, " "), "")


@dataclass(frozen=True)
class WordOrder:
    """Maps words to integer tokens that pack a frequency level above a 56-bit hash.

    `levels` holds one byte per hash bucket: floor(2 * log2(count + 1)).
    """

    levels: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, num_buckets: int) -> "WordOrder":
        """Build the ordering from word counts in `text`. `num_buckets` must be a power of two."""
        if num_buckets.bit_count() != 1:
            raise ValueError("the number of slots must be a power of two")
        single_line = replace(plain(col("text")), lit("\n"), lit(" "))
        words = df.select(explode(split(single_line, " ")).alias("word"))
        level = floor(2 * log2(count("*") + 1)).cast("byte").alias("level")
        levels_df = words.groupBy(
            _hash_bucket(col("word"), num_buckets).alias("slot")
        ).agg(level)
        with temporary_settings(df.sparkSession, _FAST_AGGREGATION_CONF):
            levels_table = store(levels_df, "word-levels", dictionary=False).toArrow()
        levels = np.zeros(num_buckets, np.int8)
        levels[levels_table["slot"].to_numpy()] = levels_table["level"].to_numpy()
        return cls(levels)

    def with_tokens(self, df: DataFrame, words: Column) -> DataFrame:
        """Add `tokens`, the distinct tokens of `words` in ascending order."""

        def encode_words(levels: Column) -> Column:
            def encode_word(word: Column) -> Column:
                word_hash = shiftrightunsigned(xxhash64(word), 64 - _HASH_BITS)
                level = get(levels, _hash_bucket(word, len(self.levels))).cast("long")
                # Spark only sorts an array without boxing if its elements are non-nullable.
                return shiftleft(coalesce(level, lit(0)), _HASH_BITS).bitwiseOR(
                    word_hash
                )

            return transform(words, encode_word)

        levels_df = df.sparkSession.createDataFrame(pa.table({"levels": [self.levels]}))
        # Reference the lookup table once so it is inlined as a shared value, not copied per row.
        tokens = sort_array(array_distinct(transform(array("rarity"), encode_words)[0]))
        with_levels = df.withColumn("rarity", levels_df.scalar())
        return with_levels.select(*df.columns, tokens.alias("tokens"))

    def even_cuts(self, num_partitions: int) -> list[int]:
        """Return ascending range boundaries that partition a long line's tokens about evenly."""
        counts = np.exp2(self.levels / 2)
        weights = np.minimum(counts, counts.sum() * _MAX_FREQUENCY_SHARE)
        cum_weights = np.cumsum([0, *np.bincount(self.levels, weights)])
        quantiles = np.interp(
            cum_weights[-1] * np.arange(1, num_partitions) / num_partitions,
            cum_weights,
            np.arange(len(cum_weights)),
        )
        return [int(quantile * 2**_HASH_BITS) for quantile in quantiles]


def _hash_bucket(word: Column, num_buckets: int) -> Column:
    return F.hash(word).bitwiseAND(num_buckets - 1)
