"""Align the tokens that two tokenizers, A and B, produce for the same texts.

Each text is split into byte ranges (chunks), and each chunk becomes a fragment (see :mod:`halfstar.llm.fragments`).
A short text is a single chunk and is aligned within one task. The chunks of a long text are distributed across many
tasks, and their fragments are merged by a tree reduction.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    is_valid_utf8,
    lit,
    monotonically_increasing_id,
    octet_length,
    when,
)

from halfstar.llm.arrays import (
    to_list_array,
    split_batches_by_bytes,
    lengths_to_offsets,
    slice_by_bytes,
)
from halfstar.llm.fragments import (
    Fragment,
    Tokens,
    merge_fragments,
    build_fragment,
    extract_token_groups,
    serialize_fragment,
    deserialize_fragment,
)
from halfstar.llm.pieces import split_into_pieces, get_worker_cache
from halfstar.llm.staging import stage
from halfstar.llm.tokenizer_pair import (
    UNDECODABLE_TOKEN,
    Vocabulary,
    build_pair_encoder,
)
from halfstar.operators.sizing import choose_num_partitions, repartition_if_small

_PORTION_BYTES = 3 * 1024**2
_MEMORY_BYTES = 20 * 1024**2
_RESULT_BATCH_BYTES = 512 * 1024
_CHUNK_KEY_SCHEMA = "doc_id bigint, serial_id bigint, part bigint"
_CHUNK_SCHEMA = (
    f"{_CHUNK_KEY_SCHEMA}, parts bigint, text string, start bigint, stop bigint"
)
_FRAGMENT_SCHEMA = f"{_CHUNK_KEY_SCHEMA}, fragment array<binary>"


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size in bytes and the number of fragments merged per reduce step. Neither affects the result."""

    chunk_bytes: int = 32 * 1024
    fan_in: int = 16

    def __post_init__(self) -> None:
        if self.chunk_bytes < 1 or self.fan_in < 2:
            raise ValueError("chunk_bytes must be positive and fan_in at least 2.")


class AlignmentReducer(NamedTuple):
    """Reduces a batch of aligned texts to rows of ``schema`` in the same task, so their tokens need not be transferred."""

    function: Callable[[pa.RecordBatch], pa.RecordBatch]
    schema: str


_IDENTITY_DIGEST = AlignmentReducer(
    lambda batch: batch,
    "doc_id bigint, " + ", ".join(f"{name} array<int>" for name in Tokens._fields),
)


def align_tokens(
    docs: DataFrame,
    vocab_a: Vocabulary,
    vocab_b: Vocabulary,
    chunking: ChunkingConfig = ChunkingConfig(),
    digest: AlignmentReducer = _IDENTITY_DIGEST,
) -> DataFrame:
    """Return ``doc_id``, ``a_ids``, ``b_ids`` and the group sizes ``a_sizes`` and ``b_sizes`` for each row of ``docs``.

    Both tokenizers receive the full, untruncated text with a leading space, and special tokens are treated as plain
    text. A group ends at every token boundary shared by both tokenizers. A text has no tokens if it is null or empty,
    or if either tokenizer's tokens do not decode back to its bytes. Rows with null or duplicate ids are kept. Empty
    input returns no rows, and extra columns are ignored regardless of name. The broadcast size depends only on the
    vocabularies.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        {"a": tuple(vocab_a), "b": tuple(vocab_b)}
    )
    has_text = (octet_length("text") > 0) & is_valid_utf8("text")
    prefixed_text = when(has_text, concat(lit(" "), "text")).otherwise("").alias("text")
    is_long = coalesce(octet_length("text"), lit(0)) >= chunking.chunk_bytes
    short_df, long_df = (
        docs.filter(condition).select(col("doc_id").cast("bigint"), prefixed_text)
        for condition in (~is_long, is_long)
    )

    single_chunk_df = repartition_if_small(short_df).withColumns(
        {"start": lit(0), "stop": octet_length("text")}
    )
    aligned_df = single_chunk_df.mapInArrow(
        partial(_align_short_texts, shared, digest), digest.schema
    )

    # serial_id is only a surrogate key. It is non-deterministic, so staging the table keeps it stable.
    keyed_df = long_df.withColumn("serial_id", monotonically_increasing_id())
    chunks_df = stage(
        keyed_df.mapInArrow(partial(_slice_texts, chunking.chunk_bytes), _CHUNK_SCHEMA),
        wide_rows=True,
    )
    max_parts = chunks_df.agg(F.max("parts")).first()[0] or 0
    depth = 0
    max_leaves = 0
    while max_leaves < max_parts:
        depth += 1
        depth_chunks_df = chunks_df.filter(
            col("parts").between(max_leaves + 1, chunking.fan_in**depth)
        )
        repartitioned_df = depth_chunks_df.repartition(
            choose_num_partitions(chunks_df), "serial_id", "part"
        )
        fragments_df = repartitioned_df.mapInArrow(
            partial(_pack_fragments, shared), _FRAGMENT_SCHEMA
        )
        aligned_df = aligned_df.union(
            _tree_reduce_fragments(fragments_df, chunking.fan_in, depth, digest)
        )
        max_leaves = chunking.fan_in**depth
    return aligned_df


def _tree_reduce_fragments(
    fragments_df: DataFrame, fan_in: int, depth: int, digest: AlignmentReducer
) -> DataFrame:
    """Merge adjacent fragments, at most ``fan_in`` at a time, leaving one fragment per text after ``depth`` steps."""

    def merge_group(group: pa.Table) -> Fragment | None:
        return reduce(
            merge_fragments,
            map(deserialize_fragment, group.sort_by("part")["fragment"].to_pylist()),
        )

    def reduce_inner_node(group: pa.Table) -> pa.Table:
        fragment = pa.array(
            [serialize_fragment(merge_group(group))], pa.list_(pa.binary())
        )
        key_columns = {
            "doc_id": group["doc_id"][:1],
            "serial_id": group["serial_id"][:1],
            "part": group["parent"][:1],
        }
        return pa.table(key_columns | {"fragment": fragment})

    def reduce_root(group: pa.Table) -> pa.Table:
        return pa.table(
            digest.function(
                _build_aligned_batch(
                    group["doc_id"][:1].combine_chunks(), [merge_group(group)]
                )
            )
        )

    for _ in range(depth - 1):
        grouped_by_parent = fragments_df.withColumn(
            "parent", floor(col("part") / fan_in)
        ).groupBy("serial_id", "parent")
        fragments_df = grouped_by_parent.applyInArrow(
            lambda group: reduce_inner_node(group), _FRAGMENT_SCHEMA
        )
    return fragments_df.groupBy("serial_id").applyInArrow(
        lambda group: reduce_root(group), digest.schema
    )


def _slice_texts(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each text into byte ranges, extending the text of each range to the enclosing word boundaries."""
    for batch in batches:
        for row_index, text in enumerate(batch["text"]):
            data = text.as_buffer().to_pybytes()
            spans = list(
                pairwise(
                    [(0, 0, 0), *_find_split_boundaries(data, size), (len(data),) * 3]
                )
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.repeat(batch["doc_id"][row_index], len(spans)),
                    "serial_id": pa.repeat(batch["serial_id"][row_index], len(spans)),
                    "part": np.arange(len(spans)),
                    "parts": np.full(len(spans), len(spans)),
                    "text": [
                        data[text_start:text_stop].decode()
                        for (text_start, _, _), (_, _, text_stop) in spans
                    ],
                    "start": [
                        start - text_start for (text_start, start, _), _ in spans
                    ],
                    "stop": [
                        stop - text_start for (text_start, _, _), (_, stop, _) in spans
                    ],
                }
            )


def _find_split_boundaries(data: bytes, size: int) -> Iterator[tuple[int, int, int]]:
    """Yield each multiple of ``size`` between the nearest offsets on either side that no token can span.

    Split points deep inside a very long word are skipped.
    """
    for split_point in range(size, len(data), size):
        pieces, _ = split_into_pieces(
            pa.array([data[split_point - size : split_point + size]], pa.binary())
        )
        boundaries = (
            lengths_to_offsets(pc.binary_length(pieces).to_numpy())[1:-1]
            + split_point
            - size
        )
        before = boundaries[boundaries <= split_point]
        after = boundaries[boundaries >= split_point]
        if len(before) and len(after):
            yield int(before[-1]), split_point, int(after[0])


def _iter_fragment_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, list[Fragment | None]]]:
    """Yield small batches of chunks together with their fragments."""
    a_byte_lengths, b_byte_lengths = (
        pc.binary_length(Vocabulary(*shared.value[side]).spellings).to_numpy()
        for side in "ab"
    )

    def to_fragment(combined_ids: np.ndarray, start: int, stop: int) -> Fragment | None:
        if UNDECODABLE_TOKEN in combined_ids:
            return None
        a_ids = combined_ids.compress(combined_ids >= 0)
        b_ids = ~combined_ids.compress(combined_ids < 0)
        return build_fragment(
            a_ids,
            a_byte_lengths.take(a_ids).cumsum(),
            b_ids,
            b_byte_lengths.take(b_ids).cumsum(),
            range(start, stop),
        )

    for batch in split_batches_by_bytes(batches, _PORTION_BYTES):
        encoded = get_worker_cache(shared, build_pair_encoder, _MEMORY_BYTES).encode(
            batch["text"]
        )
        pa.default_memory_pool().release_unused()
        ids = np.split(encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1])
        starts = batch["start"].to_pylist()
        stops = batch["stop"].to_pylist()
        for row_slice in slice_by_bytes(batch["text"], _RESULT_BATCH_BYTES):
            yield batch[row_slice], list(
                map(to_fragment, ids[row_slice], starts[row_slice], stops[row_slice])
            )


def _align_short_texts(
    shared: Broadcast, digest: AlignmentReducer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, fragments in _iter_fragment_batches(shared, batches):
        yield digest.function(_build_aligned_batch(batch["doc_id"], fragments))


def _pack_fragments(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, fragments in _iter_fragment_batches(shared, batches):
        serialized = pa.array(map(serialize_fragment, fragments), pa.list_(pa.binary()))
        yield batch.select(["doc_id", "serial_id", "part"]).append_column(
            "fragment", serialized
        )


def _build_aligned_batch(
    doc_ids: pa.Array, doc_fragments: Iterable[Fragment | None]
) -> pa.RecordBatch:
    columns = zip(*map(extract_token_groups, doc_fragments), strict=True)
    list_arrays = (
        to_list_array(
            np.concatenate(column), lengths_to_offsets(list(map(len, column)))
        )
        for column in columns
    )
    return pa.record_batch([doc_ids, *list_arrays], ["doc_id", *Tokens._fields])
