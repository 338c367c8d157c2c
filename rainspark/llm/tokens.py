"""Encode large batches of text to token ids using a `tokenizers` file."""

import json
import os
from collections.abc import Iterator
from functools import reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rainspark.llm.batches import (
    slice_by_size,
    get_byte_buffers,
    array_from_buffers,
    counts_to_offsets,
)

# `tokenizers` uses about 100 bytes of memory per token while encoding, so keep its batches small.
_ENCODE_BATCH_BYTES = 1 << 18
_WORDS_PER_STRING = 128
_OUTPUT_BYTES = 2 << 20
_SPACES, _STOPS = " \n", ".,"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class BatchEncoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    Byte-level tokens never cross the start of a word, so for those tokenizers each distinct word
    in a batch is encoded only once, which is several times faster. The tokenizer file is read
    when the encoder is constructed, so executors do not need a copy of it.
    """

    def __init__(self, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(config_json)
        self._token_bytes = _token_bytes(config)
        self._openers = "".join(
            {chr(t["content"].encode()[0]) for t in config["added_tokens"]}
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token ids and per-text token counts for each slice of `texts`."""
        slices = slice_by_size(pc.binary_length(texts), _OUTPUT_BYTES)
        if self._token_bytes is None:
            yield from (self._encode_whole(texts[rows]) for rows in slices)
            return
        words, word_offsets = _pretokenize(texts, self._openers)
        ids_by_word = self._encode_words(words.dictionary)
        for rows in slices:
            bounds = word_offsets[rows.start : rows.stop + 1]
            encoded = ids_by_word.take(words.indices[bounds[0] : bounds[-1]])
            yield encoded.values.to_numpy(), np.diff(
                encoded.offsets.to_numpy()[bounds - bounds[0]]
            )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids, counts = [np.empty(0, np.uint32)], []
        for rows in slice_by_size(pc.binary_length(texts), _ENCODE_BATCH_BYTES):
            strings = texts[rows].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids.append(
                np.fromiter(chain.from_iterable(e.ids for e in encodings), np.uint32)
            )
            counts += map(len, encodings)
        return np.concatenate(ids), np.array(counts, np.int64)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words concatenated into longer strings, then split the ids by word byte offset."""
        data, offsets = get_byte_buffers(words)
        is_boundary = np.append(
            ~_word_start_mask(data, offsets, self._openers)[offsets[:-1]], True
        )
        is_boundary[::_WORDS_PER_STRING] = True
        ids, _ = self._encode_whole(
            array_from_buffers(data, offsets[is_boundary], pa.string())
        )
        id_offsets = np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return each token's byte length by id, or None if words cannot be encoded independently."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or config["model"].get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        or any(set(token["content"]) & set(_SPACES + _STOPS) for token in added_tokens)
    ):
        return None
    sizes = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)], np.int32
    )


def _matches_any_char(data: np.ndarray, characters: str) -> np.ndarray:
    return reduce(np.logical_or, (data == ord(character) for character in characters))


def _word_start_mask(
    data: np.ndarray, offsets: np.ndarray, added_token_prefixes: str
) -> np.ndarray:
    """Mark spaces and newlines followed, in the same text, by a byte that cannot start whitespace.

    Whitespace before an added token must not be split, so positions followed by one of
    `added_token_prefixes` (the first bytes of those tokens) are excluded.
    """
    is_start = _matches_any_char(data, _SPACES)
    # In UTF-8, all non-ASCII whitespace starts with one of these four bytes.
    is_start[:-1] &= (data[1:] > ord(" ")) & ~_matches_any_char(
        data[1:], "\xc2\xe1\xe2\xe3" + added_token_prefixes
    )
    is_start[offsets[offsets > 0] - 1] = False
    return is_start


def _find_split_points(texts: pa.Array, added_token_prefixes: str) -> np.ndarray:
    """Return the byte offsets of each text, space-prefixed word, and period or comma after a word."""
    data, offsets = get_byte_buffers(texts)
    is_start = _word_start_mask(data, offsets, added_token_prefixes)
    after_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    is_start[1:] |= after_letter & _matches_any_char(data[1:], _STOPS)
    is_start[offsets[offsets < len(data)]] = True
    return np.flatnonzero(is_start).astype(np.int32)


def _pretokenize(
    texts: pa.Array, added_token_prefixes: str
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the texts as independently encodable words, and the index of each text's first word."""
    data, offsets = get_byte_buffers(texts)
    slices = slice_by_size(pc.binary_length(texts), _ENCODE_BATCH_BYTES)
    splits = [
        _find_split_points(texts[rows], added_token_prefixes) + offsets[rows.start]
        for rows in slices
    ]
    splits = np.concatenate([*splits, offsets[-1:]])
    return array_from_buffers(
        data, splits, pa.string()
    ).dictionary_encode(), np.searchsorted(splits, offsets)
