"""BPE encoding and decoding of a corpus with a tokenization automaton.

The tokenizer's own normalizer and pre-tokenizer split a text into words. The merges are never applied directly: each
word's tokens are the labels on its path through :mod:`halfstar.llm.merge_automaton`, and decoding emits those labels.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col
from tokenizers import Tokenizer

from halfstar.llm.arrays import (
    to_list_array,
    split_batches_by_bytes,
    lengths_to_offsets,
    slice_by_bytes,
)
from halfstar.llm.documents import select_id_and_text
from halfstar.llm.merge_automaton import MergeAutomaton, compile_merges
from halfstar.llm.pieces import (
    validate_word_boundaries,
    disable_truncation_and_padding,
    get_worker_cache,
)
from halfstar.operators.sizing import repartition_if_small

_PORTION_BYTES = 3 * 1024**2
_MEMORY_BYTES = 14 * 1024**2
_RESULT_BATCH_BYTES = 1024**2


def encode_documents(
    docs: DataFrame, tokenizer_json: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row of ``docs``, returning ``doc_id``, ``ids`` and, optionally, the round-tripped text ``decoded``.

    No special tokens are added, but those already in a text are recognised. Null text is treated as empty, and long
    text is never truncated. Document ids may be null or duplicated. Empty input returns no rows, and extra columns are
    ignored regardless of their names. The size of the broadcast lookup tables depends only on the vocabulary.
    """
    tables = _broadcast_tokenizer_tables(docs.sparkSession.sparkContext, tokenizer_json)
    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return repartition_if_small(select_id_and_text(docs)).mapInArrow(
        partial(_encode_batches, tables, with_decoded), schema
    )


def decode_documents(encoded_df: DataFrame, tokenizer_json: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``, skipping null and unknown token ids.

    A byte-level decoder restores the original bytes. Without a decoder, the token labels are joined with spaces.
    """
    tables = _broadcast_tokenizer_tables(
        encoded_df.sparkSession.sparkContext, tokenizer_json
    )

    def decode(ids: pa.Array) -> pa.Array:
        return _decode_ids(tables.value, ids)

    valid_ids = F.filter(
        col("ids").cast("array<int>"),
        lambda token_id: token_id.between(0, len(tables.value["labels"]) - 1),
    )
    return encoded_df.select(
        "doc_id",
        arrow_udf(decode, "string")(coalesce(valid_ids, array())).alias("text"),
    )


def _broadcast_tokenizer_tables(
    context: SparkContext, tokenizer_json: str
) -> Broadcast:
    return context.broadcast(_compile_on_executor(context, tokenizer_json))


@lru_cache(maxsize=4)
def _compile_on_executor(context: SparkContext, tokenizer_json: str) -> dict:
    """Compile on an executor: peak memory is over ten times the result size, and the driver would not release it."""

    def try_compile(config_json: str) -> dict | ValueError:
        try:
            return compile_tokenizer(disable_truncation_and_padding(config_json))
        except ValueError as error:
            return error

    (result,) = context.parallelize([tokenizer_json], 1).map(try_compile).collect()
    if isinstance(result, ValueError):
        raise result
    return result


def compile_tokenizer(tokenizer_json: str) -> dict:
    """Compile a byte-level BPE tokenizer, with or without an end-of-word suffix, into plain lookup tables for tasks."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    decoder = (config["decoder"] or {}).get("type")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    if model["type"] != "BPE" or unsupported or decoder not in (None, "ByteLevel"):
        raise ValueError(
            "Only plain BPE with a byte-level decoder, or none, can be compiled."
        )
    validate_word_boundaries(Tokenizer.from_str(tokenizer_json))

    vocabulary = model["vocab"]
    alphabet = byte_alphabet()
    symbols = np.zeros((2, max(map(ord, alphabet)) + 1), np.int32)
    for row, suffix in enumerate(("", model.get("end_of_word_suffix") or "")):
        if any(char + suffix not in vocabulary for char in alphabet):
            raise ValueError("The vocabulary must have a symbol for every byte.")
        symbols[row, list(map(ord, alphabet))] = [
            vocabulary[char + suffix] for char in alphabet
        ]
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    id_to_token = {
        token_id: token for token, token_id in (vocabulary | added_tokens).items()
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        (vocabulary[left], vocabulary[right], vocabulary[left + right])
        for left, right in pairs
    ]
    base_token_ids = {
        *symbols[:, list(map(ord, alphabet))].ravel().tolist(),
        *added_tokens.values(),
    }

    def token_to_bytes(token: str) -> bytes:
        return (
            bytes(map(alphabet.get, token))
            if decoder and alphabet.keys() >= set(token)
            else token.encode()
        )

    return {
        "automaton": compile_merges(
            max(id_to_token) + 1, sorted(base_token_ids), merges
        )._asdict(),
        "symbols": symbols,
        "added": added_tokens,
        "splitter": json.dumps(
            config | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
        ),
        "labels": pa.array(
            [
                token_to_bytes(id_to_token.get(token_id, ""))
                for token_id in range(max(id_to_token) + 1)
            ],
            pa.binary(),
        ),
        "separator": b"" if decoder else b" ",
    }


def byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping: printable bytes represent themselves, and the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }


class WordEncoder:
    """Splits text chunks into words and encodes them with the merge automaton."""

    def __init__(self, tables: dict):
        splitter = Tokenizer.from_str(tables["splitter"])
        self._normalize = (
            splitter.normalizer.normalize_str if splitter.normalizer else str
        )
        self._split = splitter.pre_tokenizer.pre_tokenize_str
        self._automaton = MergeAutomaton(**tables["automaton"])
        # Represent each added token as a one-character word, using a code point outside the byte alphabet.
        symbols = tables["symbols"]
        added_tokens = tables["added"]
        self._symbols = np.hstack(
            [symbols, np.array([list(added_tokens.values())] * 2, np.int32)]
        )
        self._added = {
            token: chr(symbols.shape[1] + index)
            for index, token in enumerate(added_tokens)
        }
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, sorted(added_tokens, reverse=True))) or '(?!)'})"
        )

    def __call__(self, chunks: pa.Array) -> pa.ListArray:
        words, word_offsets = [], [0]
        for chunk in chunks.to_numpy(zero_copy_only=False):
            for part in self._added_pattern.split(chunk):
                if part in self._added:
                    words.append(self._added[part])
                else:
                    words += [word for word, _ in self._split(self._normalize(part))]
            word_offsets.append(len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(list(map(len, words)))
        is_word_end = np.zeros(len(code_points), np.intp)
        is_word_end[offsets[1:] - 1] = 1
        ids, id_offsets = self._automaton.encode(
            self._symbols[is_word_end, code_points], offsets
        )
        return to_list_array(ids, id_offsets[word_offsets])


def _encode_batches(
    tables: Broadcast, with_decoded: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _PORTION_BYTES):
        ids = get_worker_cache(tables, WordEncoder, _MEMORY_BYTES).encode(batch["text"])
        # Arrow would otherwise retain its peak allocation, on top of memory left by earlier jobs in a reused worker.
        pa.default_memory_pool().release_unused()
        for row_slice in slice_by_bytes(batch["text"], _RESULT_BATCH_BYTES):
            decoded = (
                {"decoded": _decode_ids(tables.value, ids[row_slice])}
                if with_decoded
                else {}
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][row_slice], "ids": ids[row_slice]} | decoded
            )


def _decode_ids(tables: dict, ids: pa.ListArray) -> pa.Array:
    labels = to_list_array(
        tables["labels"].take(ids.flatten()),
        lengths_to_offsets(ids.value_lengths().to_numpy()),
    )
    texts = pc.binary_join(labels, tables["separator"]).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())
