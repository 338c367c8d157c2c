"""Format conversations for fine-tuning, with a loss mask and round-trip validation."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit
from pyspark.sql.pandas.types import from_arrow_schema

from rainspark.llm.batches import slice_by_size
from rainspark.llm.chat_grammar import (
    BOS_TOKEN,
    GrammarError,
    parse,
    render_turn,
    unescape,
)
from rainspark.llm.steps import text_or_empty

_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "block": pa.int64(),
        "part": pa.int64(),
        "formatted": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "escaped_turns": pa.int64(),
    }
)
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "escaped_turns": pa.int64(),
    }
)
_MAX_BLOCK_ID = 2**63 - 1
_BATCH_CHARS = 4 << 20


def format_conversations(
    turns: DataFrame, block_turns: int = 256, part_chars: int = 1 << 20
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` with the `chat_grammar` template.

    Returns `conv_id`, `block`, `part`, the `formatted` text, its `loss_spans` (code point offsets
    of each assistant text) and the number of `escaped_turns`. Each output is parsed back and
    validated against its source rows, and the loss mask is derived from that parse.

    A typical conversation produces one row. A very long one is partitioned across tasks in blocks
    of `block_turns` turn numbers, and a new row starts once a turn brings the current one to
    `part_chars`. Concatenating the rows in `block`, `part` order gives the full conversation.

    Null roles and texts are treated as empty. Turns with a null number sort last, ties are broken
    by role and then text, and duplicate rows are kept. Rows with a null id form one conversation.
    """
    rows = turns.select(
        col("conv_id").cast("long"),
        coalesce(floor(col("turn") / block_turns), lit(_MAX_BLOCK_ID)).alias("block"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    # A sentinel row with a null role sorts first in each conversation and renders as the BOS token.
    bos_rows = rows.groupBy("conv_id").agg(F.min("block").alias("block"))
    sorted_rows = (
        rows.unionByName(bos_rows, allowMissingColumns=True)
        .repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", "block", "turn", "role", "text")
    )

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        blocks = groupby(_rows(batches, "text"), itemgetter("conv_id", "block"))
        for (conv_id, block), block_rows in blocks:
            for part_index, part in enumerate(
                _split_into_parts(block_rows, part_chars)
            ):
                records.append(
                    {
                        "conv_id": conv_id,
                        "block": block,
                        "part": part_index,
                        **_render_part(part),
                    }
                )
                size += len(records[-1]["formatted"])
                if size >= _BATCH_CHARS:
                    yield pa.RecordBatch.from_pylist(records, _PARTS_SCHEMA)
                    records, size = [], 0
        yield pa.RecordBatch.from_pylist(records, _PARTS_SCHEMA)

    return sorted_rows.mapInArrow(render_partition, from_arrow_schema(_PARTS_SCHEMA))


def parse_and_digest_conversations(formatted: DataFrame) -> DataFrame:
    """Parse the output of `format_conversations` and compute digests and counts per conversation.

    Returns `conv_id`, `n_turns`, `turns_sha256` (over each turn's newline-terminated role and
    text), `loss_chars` and `loss_sha256` (over the unescaped text in the loss spans),
    `formatted_chars` and `escaped_turns`. SHA-256 is sequential, so a single task streams each
    conversation, one row at a time.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_rows(batches, "formatted"), itemgetter("conv_id"))
        for records in batched(
            (_digest_conversation(*conversation) for conversation in conversations),
            4096,
        ):
            yield pa.RecordBatch.from_pylist(records, _DIGESTS_SCHEMA)

    parts = formatted.select(*_PARTS_SCHEMA.names).repartition("conv_id")
    sorted_parts = parts.sortWithinPartitions("conv_id", "block", "part")
    return sorted_parts.mapInArrow(digest_partition, from_arrow_schema(_DIGESTS_SCHEMA))


def _rows(batches: Iterable[pa.RecordBatch], text_column: str) -> Iterator[dict]:
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[text_column]), _BATCH_CHARS
        ):
            yield from batch[row_slice].to_pylist()


def _split_into_parts(rows: Iterable[dict], part_chars: int) -> Iterator[list[dict]]:
    """Render each row and group the results into parts of bounded size."""
    part, size = [], 0
    for row in rows:
        is_bos = row["role"] is None
        rendered, escaped = (
            (BOS_TOKEN, False) if is_bos else render_turn(row["role"], row["text"])
        )
        part.append({**row, "rendered": rendered, "escaped": escaped})
        size += len(rendered)
        if size >= part_chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def _render_part(part: list[dict]) -> dict:
    formatted = "".join(row["rendered"] for row in part)
    parsed_turns = list(parse(formatted))
    source_turns = [
        (row["role"], row["text"]) for row in part if row["role"] is not None
    ]
    if [turn[:2] for turn in parsed_turns] != source_turns:
        raise GrammarError(
            f"conversation {part[0]['conv_id']} does not survive the round trip"
        )
    return {
        "formatted": formatted,
        "loss_spans": [
            (turn.start, turn.end) for turn in parsed_turns if turn.role == "assistant"
        ],
        "escaped_turns": sum(row["escaped"] for row in part),
    }


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "escaped_turns"), 0
    )
    for part in parts:
        formatted = part["formatted"]
        for turn in parse(formatted):
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
            counts["n_turns"] += 1
        for span in part["loss_spans"]:
            loss_text = unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(formatted)
        counts["escaped_turns"] += part["escaped_turns"]
    hashes = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **hashes}
