"""Cached tokenization whose cost scales with the number of distinct words.

Texts are split into pieces at boundaries that no token spans, and each Python worker caches the token ids of the
pieces it has seen. The cache is bounded and only affects speed: the ids match those from tokenizing the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from tokenizers import Tokenizer

from halfstar.llm.arrays import to_list_array, to_utf8_buffer

PieceEncoder = Callable[[pa.Array], pa.ListArray]

_PIECES_PER_BATCH = 8192
_PROBE_TEXT = "It's 12.5, Dr. Öz said,\n\n  café 日本 x..y, (a) \n end.\nNew York"


def read_tokenizer(file_name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON from ``folder`` (default ``$TOKENIZER_DIR``), with truncation and padding disabled."""
    return disable_truncation_and_padding(read_raw_tokenizer_json(file_name, folder))


def read_raw_tokenizer_json(file_name: str, folder: str | None = None) -> str:
    """Like :func:`read_tokenizer`, but return the file as is, avoiding the memory cost of loading the tokenizer."""
    return Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text(
        encoding="utf-8"
    )


def disable_truncation_and_padding(tokenizer_json: str) -> str:
    """Return the tokenizer JSON with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()


def validate_word_boundaries(tokenizer: Tokenizer) -> None:
    """Raise ``ValueError`` if the tokenizer does not split at the boundaries used by :func:`split_into_pieces`."""
    probe = " ".join(
        [
            _PROBE_TEXT,
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
            _PROBE_TEXT,
        ]
    )
    pieces = split_into_pieces(pa.array([probe]))[0].to_pylist()
    full_encoding, *piece_encodings = tokenizer.encode_batch(
        [probe, *pieces], add_special_tokens=False
    )
    if full_encoding.ids != [
        token_id for encoding in piece_encodings for token_id in encoding.ids
    ]:
        raise ValueError(
            "The tokenizer must split before spaces and between letters and punctuation."
        )


def split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces, returning the flattened pieces and each text's offset into them.

    A piece starts at a space or line feed that follows a character known not to be whitespace, or at a comma or
    full stop that follows an ASCII letter.
    """
    data, offsets = to_utf8_buffer(texts)

    def between(values: np.ndarray, low: int, high: int) -> np.ndarray:
        return (values >= low) & (values <= high)

    # No Unicode whitespace character starts with any of these UTF-8 lead bytes.
    ends_non_whitespace = between(data, 0x21, 0x7E)
    ends_non_whitespace[1:] |= between(data[:-1], 0xC3, 0xDF)
    ends_non_whitespace[2:] |= between(data[:-2], 0xE4, 0xEE) | (data[:-2] == 0xE0)
    is_letter = between(data | 0x20, ord("a"), ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        ends_non_whitespace[:-1] & ((data == ord(" ")) | (data == ord("\n")))[1:]
    )
    is_boundary[1:-1] |= is_letter[:-1] & ((data == ord(",")) | (data == ord(".")))[1:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.StringArray.from_buffers(
        len(boundaries) - 1,
        pa.py_buffer(boundaries.astype(np.int32)),
        pa.py_buffer(data),
    )
    return pieces, np.searchsorted(boundaries, offsets)


class PieceCache:
    """A size-bounded cache of token ids per piece that calls ``encode_pieces`` only on cache misses."""

    def __init__(self, encode_pieces: PieceEncoder, capacity_bytes: int):
        self._encode_pieces = encode_pieces
        self._capacity_bytes = capacity_bytes
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        pieces, text_offsets = split_into_pieces(texts)
        n_cached = len(self._pieces)
        dict_array = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        batch_starts = range(n_cached, len(dict_array.dictionary), _PIECES_PER_BATCH)
        new_ids = (
            self._encode_pieces(dict_array.dictionary.slice(start, _PIECES_PER_BATCH))
            for start in batch_starts
        )
        self._pieces, self._ids = dict_array.dictionary, pa.concat_arrays(
            [self._ids, *new_ids]
        )
        ids = self._ids.take(dict_array.indices[n_cached:])
        # Frequent pieces tend to appear early, so evict the newest entries first.
        max_entries = (
            len(self._pieces)
            * self._capacity_bytes
            // max(1, self._pieces.nbytes + self._ids.nbytes)
        )
        self._pieces, self._ids = self._pieces[:max_entries], self._ids[:max_entries]
        return to_list_array(ids.values, ids.offsets.to_numpy()[text_offsets])


def get_worker_cache(
    broadcast: Broadcast,
    make_encoder: Callable[[dict], PieceEncoder],
    capacity_bytes: int,
) -> PieceCache:
    """Get or create this Python worker's cache, stored in its copy of a broadcast dict to persist across tasks."""
    if "memory" not in broadcast.value:
        broadcast.value["memory"] = PieceCache(
            make_encoder(broadcast.value), capacity_bytes
        )
    return broadcast.value["memory"]
