"""SentencePiece BPE encoding with seeded merge dropout, and lossless decoding.

Each text is first split into characters. A priority queue holds every merge of adjacent symbols
that the vocabulary allows, ordered by best score and then leftmost position. When a merge is
popped, a hash of the document key, the position and the merged piece decides whether it is
dropped (Provilkov et al., "BPE-Dropout", 2020). There is no RNG state, so a retried task produces
the same ids.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from rainspark.llm.batches import (
    GOLDEN_GAMMA,
    slice_by_size,
    get_byte_buffers,
    mix64,
    counts_to_offsets,
)
from rainspark.llm.steps import text_or_empty

SPACE_SYMBOL = "\N{LOWER ONE EIGHTH BLOCK}"

_SLICE_BYTES = 1 << 20
_SLICE_IDS = 1 << 20
# Number of symbols processed at a time, small enough for their arrays to stay in the CPU cache.
_BLOCK = 1 << 15
# Segments up to this many characters are merged in vectorized batches; longer ones each use a heap.
_SHORT_STRETCH = 48
_NO_MERGE = np.iinfo(np.int64).max
# Bit width of an id, a priority or an index within a block. Three fields are packed into one int64.
_FIELD_BITS = 21
_FIELD_MASK = 2**_FIELD_BITS - 1
_MERGED_SENTINEL = -1
_HASH_MULTIPLIERS = (GOLDEN_GAMMA, 0xD6E8FEB86659FD93)


class _PairHashTable:
    """A cuckoo hash table for vectorized lookups of id pairs, with two candidate slots per pair."""

    def __init__(self, values: Mapping[tuple[int, int], int], absent: int):
        self._absent = absent
        keys = self._keys(*np.array(list(values), np.int64).reshape(-1, 2).T)
        self._width = len(keys).bit_length() + 2
        while (slot_to_index := self._place(keys)) is None:
            self._width += 1
        self._rows = np.full(1 << self._width, _NO_MERGE)
        entries = keys | np.fromiter(values.values(), np.int64)
        self._rows[list(slot_to_index)] = entries[list(slot_to_index.values())]

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's value, or `absent` if missing. `absent` must exceed all values."""
        keys = self._keys(left, right)
        first, second = (self._rows.take(slots) ^ keys for slots in self._slots(keys))
        return np.minimum(np.minimum(first, second, out=first), self._absent, out=first)

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left << _FIELD_BITS | right) << _FIELD_BITS

    def _slots(self, keys: np.ndarray) -> list[np.ndarray]:
        bits = keys.view(np.uint64)
        shift = 64 - self._width
        return [
            (bits * multiplier >> shift).view(int) for multiplier in _HASH_MULTIPLIERS
        ]

    def _place(self, keys: np.ndarray) -> dict[int, int] | None:
        """Map each occupied slot to its key index, or return None on an eviction cycle."""
        candidate_slots = np.column_stack(self._slots(keys)).tolist()
        slot_to_index = {}
        for key_index, (slot, _) in enumerate(candidate_slots):
            for _ in range(len(keys) + 1):
                slot_to_index[slot], key_index = key_index, slot_to_index.get(slot)
                if key_index is None:
                    break
                slot = sum(candidate_slots[key_index]) - slot
            else:
                return None
        return slot_to_index


class SentencePieceModel:
    """Lookup tables for a SentencePiece BPE model with byte fallback and no normalization."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        vocab_ids = range(len(model))
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        probe = " A\t\N{LATIN SMALL LIGATURE FI}  b "
        is_lossless = model.normalize(probe) == f" {probe}".replace(" ", SPACE_SYMBOL)
        if not (is_lossless and all(model.is_byte(self.byte_ids.tolist()))):
            raise ValueError(
                "the model must have byte fallback, a dummy prefix and no normalizer"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = {
            model.id_to_piece(n): n
            for n in vocab_ids
            if not any(check(n) for check in special_checks)
        }

        # The first id past the vocabulary marks a character that needs byte fallback. This includes
        # a literal `SPACE_SYMBOL`, which would otherwise decode as a space.
        self.foreign = len(model)
        self.character_ids = np.full(0x110000, self.foreign, np.int32)
        for piece in (piece for piece in ids if len(piece) == 1):
            self.character_ids[ord(piece.replace(SPACE_SYMBOL, " "))] = ids[piece]

        self.merges = {
            (ids[piece[:split]], ids[piece[split:]]): piece_id
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        # An adjacent pair maps to its merged piece, or else to `foreign`. Characters that are never
        # adjacent in any piece map to `foreign + 1`, since no later merge can join them either.
        bigrams = {
            (a, b) for piece in ids for a, b in pairwise(piece) if a in ids and b in ids
        }
        joinable = {(ids[a], ids[b]): self.foreign for a, b in bigrams}
        self.pairs = _PairHashTable(joinable | self.merges, absent=self.foreign + 1)
        latin1_ids = self.character_ids[:256].astype(int)
        self._latin_pairs = self.pairs.get(latin1_ids[:, None], latin1_ids).astype(
            np.int32
        )
        ranks = np.unique(
            [-model.get_score(n) for n in vocab_ids], return_inverse=True
        )[1]
        self.priorities = ranks.tolist()
        self.entries = np.append(
            ranks << 2 * _FIELD_BITS | vocab_ids, [_NO_MERGE, _NO_MERGE]
        )

        piece_bytes = [b"" if model.is_control(n) else "�".encode() for n in vocab_ids]
        for piece, piece_id in ids.items():
            piece_bytes[piece_id] = piece.replace(SPACE_SYMBOL, " ").encode()
        for byte, piece_id in enumerate(self.byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        self._spellings = pa.array([*piece_bytes, "�".encode()])

    def encode(
        self, texts: Sequence[str], keys: np.ndarray, dropout: float
    ) -> pa.Array:
        """Encode each text to piece ids, using its 64-bit key to seed merge dropout."""
        # Texts are separated by a newline that produces no id; the space is the dummy prefix.
        framed = [f"\n {text}" if text else "\n" for text in texts] + ["\n"]
        separators = counts_to_offsets(np.array([len(text) for text in framed]))[:-1]
        code_points = np.frombuffer("".join(framed).encode("utf-32-le"), "<u4")
        symbols = self.character_ids.take(code_points)
        symbols[separators] = self.foreign
        candidates = self._first_offers(code_points, symbols, separators)
        _MergeQueue(self, symbols, candidates, dropout).work_off(separators, keys)
        symbols[separators] = _MERGED_SENTINEL

        positions = np.flatnonzero(symbols != _MERGED_SENTINEL)
        ids = symbols.take(positions)
        offsets = np.searchsorted(positions, separators)
        fallback_indices = np.flatnonzero(ids == self.foreign)
        data = np.frombuffer(
            code_points[positions[fallback_indices]]
            .tobytes()
            .decode("utf-32-le")
            .encode(),
            np.uint8,
        )
        is_continuation = data & 0xC0 == 0x80
        insert_indices = fallback_indices[
            np.cumsum(~is_continuation)[is_continuation] - 1
        ]
        ids = np.insert(ids, insert_indices, self.foreign)
        ids[ids == self.foreign] = self.byte_ids[data]
        offsets += np.searchsorted(insert_indices, offsets)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _first_offers(
        self, code_points: np.ndarray, symbols: np.ndarray, separators: np.ndarray
    ) -> np.ndarray:
        """Look up every adjacent pair in `pairs`. Latin-1 pairs use a table that avoids hashing."""
        low_bytes = code_points.astype(np.uint16) & 0xFF
        needs_hash = code_points > 0xFF
        candidates = self._latin_pairs.take(low_bytes[:-1] << 8 | low_bytes[1:])
        needs_hash[separators] = True
        positions = np.flatnonzero(needs_hash[:-1] | needs_hash[1:])
        for left in np.array_split(positions, len(positions) // _BLOCK + 1):
            candidates[left] = self.pairs.get(
                symbols.take(left).astype(int), symbols.take(left + 1)
            )
        return candidates

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text."""
        ids = id_lists.flatten().fill_null(self.foreign).to_numpy()
        safe_ids = np.where((ids >= 0) & (ids < self.foreign), ids, self.foreign)
        data, offsets = get_byte_buffers(self._spellings.take(safe_ids))
        text_offsets = offsets[
            counts_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        texts = (
            data[a:b].tobytes().decode(errors="replace")
            for a, b in pairwise(text_offsets)
        )
        return pa.array((text.removeprefix(" ") for text in texts), pa.string())


class _MergeQueue:
    """Applies candidate merges to an array of symbols in place, in priority order."""

    def __init__(
        self,
        model: SentencePieceModel,
        symbols: np.ndarray,
        candidates: np.ndarray,
        dropout: float,
    ):
        self._model = model
        self._symbols = symbols
        self._offers = candidates
        self._skip_below = int(dropout * 2**53)

    def work_off(self, separators: np.ndarray, keys: np.ndarray) -> None:
        """Process all merges of the texts between `separators`, given one key per text.

        Segments that no piece can join are processed independently. A symbol's dropout seed is
        its text's key plus a fixed stride times its position in the text.
        """
        boundaries = np.flatnonzero(self._offers > self._model.foreign) + 1
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        base_seeds = (
            keys.astype(np.uint64) - separators[:-1].view(np.uint64) * GOLDEN_GAMMA
        )
        seeds = np.repeat(base_seeds, np.diff(np.searchsorted(starts, separators)))
        seeds += starts.view(np.uint64) * GOLDEN_GAMMA

        length_buckets = lengths.clip(0, _SHORT_STRETCH + 1).astype(np.uint8)
        bucket_ends = np.cumsum(
            np.bincount(length_buckets, minlength=_SHORT_STRETCH + 2)
        )
        *short_buckets, long_bucket = np.split(
            np.argsort(length_buckets, kind="stable"), bucket_ends[:-1]
        )
        for length, bucket in enumerate(short_buckets[2:], start=2):
            for offset in range(0, len(bucket), _BLOCK // length):
                block = bucket[offset : offset + _BLOCK // length]
                self._work_off_short(starts[block], length, seeds[block])
        for index in long_bucket.tolist():
            self._work_off_long(
                starts.item(index), lengths.item(index), seeds.item(index)
            )

    def _passes[Bits: (int, np.ndarray)](self, seed: Bits, piece: Bits) -> Bits:
        return mix64(seed ^ piece) >> 11 >= self._skip_below

    def _work_off_short(
        self, starts: np.ndarray, length: int, seeds: np.ndarray
    ) -> None:
        """Merge equal-length segments in lockstep, with one segment per column of a grid.

        Each entry packs a merge's priority, the cell of its left symbol and its piece id, so the
        minimum of a column is its next merge. A final row of `foreign` is the sentinel for both
        ends.
        """
        model = self._model
        width = len(starts)
        rows = np.arange(length)[:, None]
        positions = starts + rows
        seeds = seeds + rows.view(np.uint64) * GOLDEN_GAMMA
        symbols = np.append(
            self._symbols.take(positions), np.full(width, model.foreign)
        )
        cells = np.arange(len(symbols))
        prev_links = np.roll(cells, width)
        next_links = cells + width
        entries = cells << _FIELD_BITS
        grid = entries.reshape(-1, width)[: length - 1]
        grid |= model.entries.take(self._offers.take(positions[:-1]))

        while len(best := (minima := grid.min(axis=0)).compress(minima != _NO_MERGE)):
            left = best >> _FIELD_BITS & _FIELD_MASK
            piece = best & _FIELD_MASK
            entries[left] = _NO_MERGE
            (accepted,) = self._passes(
                seeds.take(left), piece.view(np.uint64)
            ).nonzero()
            left = left.take(accepted)
            piece = piece.take(accepted)
            previous = prev_links.take(left)
            right = next_links.take(left)
            symbols[left], symbols[right] = piece, _MERGED_SENTINEL
            entries[right] = _NO_MERGE
            next_links[left] = following = next_links.take(right)
            prev_links[following] = left
            changed = np.concatenate([previous, left])
            right_symbols = np.concatenate([piece, symbols.take(following)])
            candidates = model.pairs.get(symbols.take(changed), right_symbols)
            entries[changed] = model.entries.take(candidates) | changed << _FIELD_BITS
        self._symbols[positions.ravel()] = symbols[:-width].astype(np.int32)

    def _work_off_long(self, start: int, length: int, seed: int) -> None:
        merges = self._model.merges
        priorities = self._model.priorities
        symbols = [*self._symbols[start : start + length].tolist(), self._model.foreign]
        prev_links = list(range(-1, length))
        next_links = list(range(1, length + 2))
        heap = [
            (priorities[piece], left, piece)
            for left, piece in enumerate(map(merges.get, pairwise(symbols)))
            if piece is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, left, piece = heapq.heappop(heap)
            right = next_links[left]
            if merges.get((symbols[left], symbols[right])) != piece:
                continue
            if not self._passes((seed + left * GOLDEN_GAMMA) % 2**64, piece):
                continue
            symbols[left], symbols[right] = piece, _MERGED_SENTINEL
            next_links[left] = following = next_links[right]
            prev_links[following] = left
            for first, second in ((prev_links[left], left), (left, following)):
                if (
                    merged := merges.get((symbols[first], symbols[second]))
                ) is not None:
                    heapq.heappush(heap, (priorities[merged], first, merged))
        self._symbols[start : start + length] = symbols[:-1]


def encode_texts(
    docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add or replace `ids`, the piece ids of `text`, dropping merges with probability `dropout`.

    The ids depend only on the text, `doc_id` and `seed`; pass the epoch as the seed to get a new
    segmentation. Duplicate rows get identical ids, a null `doc_id` is hashed like any other key,
    and an empty text has no ids. Without dropout the ids match SentencePiece's, except that a
    literal U+2581 is encoded with byte fallback so that it survives decoding.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    model = docs.sparkSession.sparkContext.broadcast(SentencePieceModel(model_path))

    @arrow_udf("array<int>")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, keys in batches:
            for rows in slice_by_size(pc.binary_length(texts), _SLICE_BYTES):
                yield model.value.encode(
                    texts[rows].to_pylist(), keys[rows].to_numpy(), dropout
                )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each use of the column.
    encode_udf = encode.asNondeterministic()
    key = xxhash64(lit(seed).cast("long"), col("doc_id").cast("long"))
    return docs.withColumn("ids", encode_udf(text_or_empty(), key))


def decode_ids(encoded_df: DataFrame, model_path: str, into: str = "text") -> DataFrame:
    """Add or replace the column `into` with the text decoded from `ids`, for any segmentation.

    Null lists and control pieces decode to an empty string. Null ids, unknown ids and invalid
    UTF-8 bytes decode to U+FFFD.
    """
    model = encoded_df.sparkSession.sparkContext.broadcast(
        SentencePieceModel(model_path)
    )

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for rows in slice_by_size(pc.list_value_length(id_lists), _SLICE_IDS):
                yield model.value.decode(id_lists[rows])

    return encoded_df.withColumn(into, decode("ids"))
