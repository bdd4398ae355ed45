"""Write a corpus as packed token ids sorted by ``doc_id``, and read it back with each document's token offset.

A *frame* holds the token ids of a few thousand consecutive documents, encoded with :mod:`halfstar.llm.simple8b`.
Frames are stored as is, one per row, in uncompressed Parquet files. This way Spark's commit protocol protects against
lost and retried tasks on any file system, and a loader can read the index columns without reading the token ids:

=============== ======================================================================
``part``        index of the file's range partition; file names sort in the same order
``first_token`` number of tokens in the preceding frames of the partition
``n_tokens``    number of tokens in the frame
``doc_ids``     ids of the frame's documents, with their token counts in ``lengths``
``packed``      the packed token ids
=============== ======================================================================
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from halfstar.llm.arrays import (
    to_list_array,
    split_batches_by_bytes,
    lengths_to_offsets,
    slice_by_bytes,
)
from halfstar.llm.documents import select_id_and_text
from halfstar.llm.pieces import PieceEncoder, validate_word_boundaries, get_worker_cache
from halfstar.llm.simple8b import PackedIds, pack
from halfstar.llm.staging import WIDE_ROW_OPTIONS

_FRAME_SCHEMA = "part bigint, first_token bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, packed binary"
_PORTION_BYTES = 6 * 1024**2
_MEMORY_BYTES = 40 * 1024**2
_FRAME_TEXT_BYTES = 3 * 1024**2


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int
) -> None:
    """Tokenize every row of ``docs``, append ``end_id`` to each, and write the token ids to a new directory.

    Null text is treated as empty and produces only ``end_id``. Null ids sort last, and rows with the same id are
    ordered by a hash of their text. No special tokens are added, but those present in the text are recognised. Long
    texts are never truncated, empty input produces files with no documents, and extra columns are ignored regardless
    of name.
    """
    validate_word_boundaries(Tokenizer.from_str(tokenizer_json))
    shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer_json})
    # The last sort key is only a salt: it splits up identical rows, which may be too many for one task.
    keyed_df = select_id_and_text(docs).withColumns(
        {"digest": xxhash64("text"), "origin": spark_partition_id()}
    )
    sorted_df = keyed_df.orderBy(asc_nulls_last("doc_id"), "digest", "origin")
    frames_df = sorted_df.mapInArrow(
        partial(_pack_frames, shared, end_id), _FRAME_SCHEMA
    )
    frames_df.write.options(compression="none", **WIDE_ROW_OPTIONS).parquet(path)


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, optionally, ``ids``.

    ``start`` is the total number of tokens in all preceding documents. The checksum is computed over the decoded ids
    as little-endian 32-bit integers, so files can be verified without passing the ids downstream.
    """
    frames_df = spark.read.schema(_FRAME_SCHEMA).parquet(path)
    part_sizes = dict(
        sorted(frames_df.groupBy("part").agg(F.sum("n_tokens")).collect())
    )
    part_starts = dict(
        zip(part_sizes, accumulate(part_sizes.values(), initial=0), strict=False)
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + (
        ", ids array<int>" if with_ids else ""
    )
    return frames_df.mapInArrow(partial(_unpack_frames, part_starts, with_ids), schema)


def _build_hf_encoder(shared: dict) -> PieceEncoder:
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(shared["tokenizer"])

    decoded_tokens = tokenizer.decode_batch(
        [[token_id] for token_id in range(tokenizer.get_vocab_size())]
    )
    is_word_start = np.array([text.startswith(" ") for text in decoded_tokens])

    def encode_texts(texts: list[str]) -> pa.ListArray:
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.int32),
            lengths_to_offsets(list(map(len, ids))),
        )

    def encode(pieces: pa.Array) -> pa.ListArray:
        """Encode pieces. Alphabetic words are encoded as one string, which halves their cost, then split at spaces."""
        is_alphabetic = pc.match_substring_regex(pieces, r"^ \pL+$").to_numpy(
            zero_copy_only=False
        )
        ids = encode_texts(
            pc.binary_join(to_list_array(pieces.filter(is_alphabetic)), "").to_pylist()
        ).values.to_numpy()
        encoded_words = to_list_array(
            ids, np.append(np.flatnonzero(is_word_start[ids]), len(ids))
        )
        if len(encoded_words) != is_alphabetic.sum():
            return encode_texts(pieces.to_pylist())
        combined = pa.concat_arrays(
            [encode_texts(pieces.filter(~is_alphabetic).to_pylist()), encoded_words]
        )
        return combined.take(np.argsort(np.argsort(is_alphabetic, kind="stable")))

    return encode


def _pack_frames(
    shared: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_token = 0
    for batch in split_batches_by_bytes(batches, _PORTION_BYTES):
        encoded = get_worker_cache(shared, _build_hf_encoder, _MEMORY_BYTES).encode(
            batch["text"]
        )
        for row_slice in slice_by_bytes(batch["text"], _FRAME_TEXT_BYTES):
            lengths = encoded[row_slice].value_lengths().to_numpy().astype(np.int64)
            ids = np.insert(
                encoded[row_slice].flatten().to_numpy(), np.cumsum(lengths), end_id
            )
            yield pa.record_batch(
                {
                    "part": [TaskContext.get().partitionId()],
                    "first_token": [first_token],
                    "n_tokens": [len(ids)],
                    "doc_ids": to_list_array(batch["doc_id"][row_slice]),
                    "lengths": to_list_array(lengths + 1),
                    "packed": [pack(ids).to_bytes()],
                }
            )
            first_token += len(ids)


def _unpack_frames(
    part_starts: dict[int, int], with_ids: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for frame in chain.from_iterable(batch.to_struct_array() for batch in batches):
        offsets = lengths_to_offsets(frame["lengths"].values.to_numpy())
        ids = PackedIds.from_bytes(frame["packed"].as_py()).unpack()
        columns = {
            "doc_id": frame["doc_ids"].values,
            "start": part_starts[frame["part"].as_py()]
            + frame["first_token"].as_py()
            + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids_crc32": [
                zlib.crc32(doc_tokens) for doc_tokens in np.split(ids, offsets[1:-1])
            ],
        }
        yield pa.record_batch(
            columns
            | (
                {"ids": to_list_array(ids.astype(np.int32), offsets)}
                if with_ids
                else {}
            )
        )
