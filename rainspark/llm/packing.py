"""Bin-pack tokenized documents into training sequences, splitting only oversized documents."""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from rainspark.llm.batches import (
    array_from_buffers,
    counts_to_offsets,
    positions_within_runs,
    iter_text_slices,
)
from rainspark.llm.bin_plan import PackingPattern, plan_sequences
from rainspark.llm.steps import store, text_or_empty
from rainspark.llm.tokens import BatchEncoder
from rainspark.session import create_local_dataframe

DEFAULT_SEQUENCE_LENGTH = 2048

_TOKEN_ID_DTYPE = np.dtype("<u4")
_BATCH_BYTES = 40 << 20
_SLOTS_SCHEMA = "length long, first_rank long, pieces long, each long, first_sequence long, first_offset long"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split it into pieces of at most `capacity` tokens.

    Only a document's first piece may be shorter than `capacity`. Returns `doc_id`, `piece`
    (zero-based), `start` (token offset within the document), `length` and `ids` (little-endian
    uint32). An empty text yields only the EOS token. All rows are processed, including those with
    null or duplicate ids.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(BatchEncoder(tokenizer_path))

    @arrow_udf("array<struct<start: long, ids: binary>>")
    def tokenize_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches, _BATCH_BYTES):
            for token_ids, token_counts in encoder.value.encode(texts):
                yield _split_token_ids(
                    np.insert(token_ids, np.cumsum(token_counts), eos_id),
                    token_counts + 1,
                    capacity,
                )

    # Use posexplode_outer so Spark does not run the UDF a second time to check for an empty array.
    exploded = docs.select(
        "doc_id", posexplode_outer(tokenize_udf(text_or_empty())).alias("piece", "cut")
    )
    length = (octet_length("cut.ids") / _TOKEN_ID_DTYPE.itemsize).cast("long")
    return exploded.select(
        "doc_id", "piece", "cut.start", length.alias("length"), "cut.ids"
    )


def _split_token_ids(
    token_ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.Array:
    piece_counts = -(-token_counts // capacity)
    unused_capacity = np.repeat(piece_counts * capacity - token_counts, piece_counts)
    starts = (positions_within_runs(piece_counts) * capacity - unused_capacity).clip(
        min=0
    )
    offsets = np.append(
        np.repeat(counts_to_offsets(token_counts)[:-1], piece_counts) + starts,
        len(token_ids),
    )
    piece_bytes = array_from_buffers(
        token_ids.astype(_TOKEN_ID_DTYPE, copy=False),
        offsets * _TOKEN_ID_DTYPE.itemsize,
        pa.binary(),
    )
    rows = pa.StructArray.from_arrays([pa.array(starts), piece_bytes], ["start", "ids"])
    return pa.ListArray.from_arrays(
        counts_to_offsets(piece_counts).astype(np.int32), rows
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, packing contiguously into few sequences.

    `pieces` must have `doc_id`, `piece` and `length`. Other columns are passed through, except that
    existing `sequence_id` and `offset` columns are replaced. A length that is null or outside 1 to
    `capacity` raises an error.

    The packing plan is computed globally from the length histogram (see `plan_sequences`). Pieces
    of equal length are interchangeable, so each is assigned to a slot by its rank among them.
    """
    spark = pieces.sparkSession
    num_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salt = pmod(xxhash64("doc_id", "piece", spark_partition_id()), lit(num_salts))
    length = coalesce(col("length").cast("long"), lit(0))
    rows = pieces.drop("sequence_id", "offset").select(
        length.alias("length"), salt.alias("lane"), struct("*").alias("row")
    )
    rows = store(rows, "pieces")
    histogram = dict(rows.groupBy("length").count().take(capacity + 1))
    slots = create_local_dataframe(
        spark, _slots(plan_sequences(histogram, capacity)), _SLOTS_SCHEMA
    )

    # Salt the ranking to avoid skew on common lengths; each salt's ranks follow the previous one's.
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    salt_offsets = (
        rows.groupBy("length", "lane").count().withColumn("earlier", rank_offset)
    )
    salted_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece"
    )
    numbered = rows.withColumn("number", row_number().over(salted_window))
    rank_in_slot = col("earlier") + col("number") - 1 - col("first_rank")
    # The plan is safe to broadcast: it has a few patterns per length, so capacity bounds its size.
    assigned = (
        numbered.join(salt_offsets, ["length", "lane"])
        .join(broadcast(slots), "length")
        .where((rank_in_slot >= 0) & (rank_in_slot < col("pieces")))
    )
    sequence_id = col("first_sequence") + call_function(
        "div", rank_in_slot, col("each")
    )
    offset = col("first_offset") + rank_in_slot % col("each") * col("length")
    return assigned.select(
        "row.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def _slots(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a `_SLOTS_SCHEMA` row per pattern run, mapping piece ranks to sequence positions."""
    next_rank, first_sequence = Counter(), 0
    for runs, num_sequences in patterns:
        offset = 0
        for length, pieces_per_sequence in runs:
            yield length, next_rank[
                length
            ], pieces_per_sequence * num_sequences, pieces_per_sequence, first_sequence, offset
            next_rank[length] += pieces_per_sequence * num_sequences
            offset += pieces_per_sequence * length
        first_sequence += num_sequences


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per `sequence_id`.

    `ids` holds the sequence's tokens. `doc_ids` and `offsets` give each piece's document and start
    position, which are needed to build an attention mask.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
