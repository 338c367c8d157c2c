"""Arrow and NumPy helpers for batch processing on executors."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

ArrayFunction = Callable[[pa.Array], pa.Array]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_UINT64_MASK = 2**64 - 1


def mix64[Bits: (int, np.ndarray)](bits: Bits) -> Bits:
    """Apply the SplitMix64 finalizer to an unsigned 64-bit integer or an array of them."""
    bits = (bits ^ (bits >> 30)) * _MIX_MULTIPLIERS[0] & _UINT64_MASK
    bits = (bits ^ (bits >> 27)) * _MIX_MULTIPLIERS[1] & _UINT64_MASK
    return bits ^ (bits >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def positions_within_runs(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def get_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes and each text's offset into it."""
    _, offsets_buffer, data_buffer = texts.buffers()
    is_large_type = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    num_offsets = texts.offset + len(texts) + 1
    offsets = np.frombuffer(
        offsets_buffer, np.int64 if is_large_type else np.int32, num_offsets
    )[texts.offset :]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array from a data buffer and byte offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def slice_by_size(sizes: pa.Array, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices totaling at most `max_size`; a larger row gets its own slice."""
    offsets = counts_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(batches: Iterable[pa.Array], max_bytes: int) -> Iterator[pa.Array]:
    """Yield each batch of texts in slices limited to `max_bytes`, using `slice_by_size`.

    Releases unused memory to the OS afterwards; otherwise the idle worker would retain it.
    """
    for texts in batches:
        yield from (
            texts[row_slice]
            for row_slice in slice_by_size(pc.binary_length(texts), max_bytes)
        )
    _release_unused_memory()


def _release_unused_memory() -> None:
    """Release unused Arrow pool memory and trim the glibc heap, which retains freed NumPy arrays."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def make_text_udf(
    func: ArrayFunction, return_type: pa.DataType, slice_bytes: int = 4 << 20
) -> Callable[[Column], Column]:
    """Wrap a function on text arrays as an Arrow UDF that processes `slice_bytes` at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, iter_text_slices(batches, slice_bytes))

    return arrow_udf(apply, from_arrow_type(return_type))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on whitespace and dictionary-encode them, so each distinct word is processed once.

    Returns the distinct words, the dictionary index of every word in the texts, and the offsets
    at which each text's words start.
    """
    word_lists = pc.utf8_split_whitespace(texts)
    encoded_words = word_lists.flatten().dictionary_encode()
    return (
        encoded_words.dictionary,
        encoded_words.indices.to_numpy(),
        word_lists.offsets.to_numpy(),
    )
