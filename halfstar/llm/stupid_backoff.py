"""Stupid backoff language model scoring (Brants et al. 2007), implemented as joins with n-gram count tables.

A word's score is ``count(context, word) / count(context)`` for the longest context it has been seen with, multiplied
by a fixed penalty for each backoff step. An out-of-vocabulary word incurs one more penalty and has a base score of
``1 / (n_words + 1)``.

For each order, the documents are exploded into n-grams, which are counted in a hash-partitioned table and joined with
that table. The counts are then joined back to the documents and the log scores are summed. The layout is columnar:
one row holds arrays of all the n-grams from one *block* of documents that fall in one hash *shard*.

Each block pre-aggregates its n-grams before the shuffle, and each shard receives data from a bounded group of blocks,
called a *region*. If the corpus has several regions, they are merged by tree aggregation: the merged shards of each
region become the blocks of the next level, until a single region holds the global counts, which are propagated back
down. This limits skew: even the most frequent n-gram has at most one entry per block of a region in any task, and
task size does not grow with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    try_divide,
    xxhash64,
)

from halfstar.llm.arrays import (
    to_list_array,
    split_batches_by_bytes,
    lengths_to_offsets,
    positions_within_runs,
    run_lengths,
    stable_argsort,
)
from halfstar.llm.documents import select_id_and_text
from halfstar.llm.staging import stage
from halfstar.llm.words import hash_ngrams, split_words
from halfstar.models.packing import pack_rows, unpack_rows
from halfstar.operators.sizing import repartition_if_small

_BLOCK_SCHEMA = "doc_ids array<bigint>, lengths array<bigint>, vocabulary array<bigint>, codes binary, n_words bigint"
_COUNT_TABLE_SCHEMA = "shard bigint, ngrams array<bigint>, counts array<bigint>"
# The most heavily shuffled arrays are stored as binary, which Spark copies in bulk. `first` is the rank of a row's
# first n-gram within its block. Match rows store one byte per n-gram in `counts` and overflow into `large_counts`.
_NGRAM_SCHEMA = (
    "shard bigint, block_id bigint, first bigint, ngrams binary, counts binary"
)
_COUNT_DTYPES = {4: np.int32, 8: np.int64}
_MATCH_SCHEMA = "block_id bigint, first bigint, counts binary, large_counts binary"
_LARGE_COUNT_SENTINEL = 255
_SCORE_SCHEMA = "doc_id bigint, n_words bigint, n_unseen bigint, log_score double"


class PartitionConfig(NamedTuple):
    """Limits that bound task memory: bytes of text per block, words per shard and blocks per region."""

    block_bytes: int = 6 * 1024**2
    shard_words: int = 1_000_000
    fan_in: int = 256


class _AggregationLevel(NamedTuple):
    """The exploded n-grams of one tree level. Each region has ``shards`` shards, with ids unique across regions."""

    ngrams: DataFrame
    regions: int
    shards: int


class NgramCounts(NamedTuple):
    """N-gram count tables. ``tables[n - 1]`` has one row per ``shard``, with sorted hashes and their ``counts``."""

    tables: list[DataFrame]
    shards: int
    n_words: int


def count_ngrams(
    docs: DataFrame, order: int = 3, partitioning: PartitionConfig = PartitionConfig()
) -> NgramCounts:
    """Count all n-grams of up to ``order`` words. N-grams never span documents, and rows are not deduplicated."""
    return _build_ngram_counts(
        _stage_blocks(docs, partitioning), order, partitioning, 1
    )[0]


def score_documents(
    docs: DataFrame,
    counts: NgramCounts,
    penalty: float = 0.4,
    partitioning: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_unseen``, ``log_score`` (natural log) and ``perplexity`` for each row.

    Text is split on whitespace, ignoring case and leading or trailing punctuation. The first words of a text use the
    available context without penalty. Null or blank text has a log score of 0 and null perplexity, and long text is
    not truncated. Ids may be null or duplicated. Empty input returns no rows, and extra columns are ignored
    regardless of their names.
    """
    blocks = _stage_blocks(docs, partitioning)
    split_factor = (
        _count_total_words(blocks) // (counts.shards * partitioning.shard_words) + 1
    )
    # Shards are hash ranges. For a larger corpus, split each shard and replicate its counts to every sub-shard.
    first_subshard = col("shard") * split_factor
    subshards = explode(sequence(first_subshard, first_subshard + split_factor - 1))
    matches = [
        _lookup_ngram_counts(
            _build_aggregation_levels(
                blocks, order, counts.shards * split_factor, partitioning
            ),
            table.withColumn("shard", subshards),
        )
        for order, table in enumerate(counts.tables, 1)
    ]
    return _score_blocks(blocks, matches, counts.n_words, penalty, False)


def score_leave_one_out(
    docs: DataFrame,
    order: int = 3,
    penalty: float = 0.4,
    partitioning: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Score each row like :func:`score_documents`, using only other rows' counts so it cannot inflate its own score.

    An n-gram that occurs once is unseen for the only row that looks it up, so the count tables omit singletons.
    """
    blocks = _stage_blocks(docs, partitioning)
    counts, trees = _build_ngram_counts(blocks, order, partitioning, 2)
    return _score_blocks(
        blocks,
        list(map(_lookup_ngram_counts, trees, counts.tables)),
        counts.n_words,
        penalty,
        True,
    )


def _stage_blocks(docs: DataFrame, partitioning: PartitionConfig) -> DataFrame:
    """Split the documents into blocks and materialize them so that block ids and contents stay stable."""
    blocks = repartition_if_small(select_id_and_text(docs)).mapInArrow(
        partial(_split_blocks, partitioning.block_bytes), _BLOCK_SCHEMA
    )
    return stage(
        blocks.withColumn("block_id", monotonically_increasing_id()), wide_rows=True
    )


def _count_total_words(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("n_words")).first()[0] or 0


def _build_aggregation_levels(
    blocks: DataFrame, order: int, shards: int, partitioning: PartitionConfig
) -> list[_AggregationLevel]:
    """Build the aggregation tree, from the per-block n-grams up to a single region that holds all ``shards``."""
    fan_in = max(2, partitioning.fan_in)
    regions = math.ceil(max(1, blocks.count()) / fan_in)
    blocks_with_region = blocks.withColumn(
        "region", pmod(xxhash64("block_id"), lit(regions))
    )
    shards_per_region = -(-shards // regions)
    levels = [
        _AggregationLevel(
            blocks_with_region.mapInArrow(
                partial(_explode_blocks, order, shards_per_region), _NGRAM_SCHEMA
            ),
            regions,
            shards_per_region,
        )
    ]
    while (child_level := levels[-1]).regions > 1:
        regions = math.ceil(child_level.regions / fan_in)
        merge = partial(
            _merge_shard,
            child_level.shards * fan_in,
            shards_per_region := -(-shards // regions),
        )
        merged = child_level.ngrams.groupBy("shard").applyInArrow(
            lambda rows: merge(rows), _NGRAM_SCHEMA
        )
        levels.append(
            _AggregationLevel(stage(merged, wide_rows=True), regions, shards_per_region)
        )
    return levels


def _build_ngram_counts(
    blocks: DataFrame, order: int, partitioning: PartitionConfig, min_count: int
) -> tuple[NgramCounts, list[list[_AggregationLevel]]]:
    n_words = _count_total_words(blocks)
    shards = n_words // partitioning.shard_words + 1
    trees = [
        _build_aggregation_levels(blocks, length, shards, partitioning)
        for length in range(1, order + 1)
    ]
    tables = [
        levels[-1]
        .ngrams.groupBy("shard")
        .applyInArrow(
            lambda rows: _build_count_table(rows, min_count), _COUNT_TABLE_SCHEMA
        )
        for levels in trees
    ]
    return NgramCounts(tables, shards, n_words), trees


def _lookup_ngram_counts(
    levels: list[_AggregationLevel], table: DataFrame
) -> DataFrame:
    """Join the top level with the count table, then recurse with its matches as the next level's count table."""
    *lower_levels, top_level = levels
    joined = (
        top_level.ngrams.groupBy("shard")
        .cogroup(table.groupBy("shard"))
        .applyInArrow(_join_counts, _MATCH_SCHEMA)
    )
    matches = stage(joined, wide_rows=True)
    if not lower_levels:
        return matches
    cogrouped = top_level.ngrams.groupBy("block_id").cogroup(
        matches.groupBy("block_id")
    )
    return _lookup_ngram_counts(
        lower_levels,
        cogrouped.applyInArrow(_matches_to_count_table, _COUNT_TABLE_SCHEMA),
    )


def _score_blocks(
    blocks: DataFrame,
    matches: list[DataFrame],
    n_words: int,
    penalty: float,
    leave_one_out: bool,
) -> DataFrame:
    max_order = len(matches)

    def sum_scores(block: pa.Table, block_matches: pa.Table) -> pa.Table:
        return _sum_scores(
            block, block_matches, max_order, n_words, penalty, leave_one_out
        )

    matches_by_order = (
        df.withColumn("order", lit(order)) for order, df in enumerate(matches, 1)
    )
    matches_by_block = reduce(DataFrame.unionByName, matches_by_order).groupBy(
        "block_id"
    )
    scores = (
        blocks.groupBy("block_id")
        .cogroup(matches_by_block)
        .applyInArrow(sum_scores, _SCORE_SCHEMA)
    )
    return scores.withColumn(
        "perplexity", exp(try_divide(-col("log_score"), "n_words"))
    )


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def _unpack_column(packed: pa.ChunkedArray, dtype: type = np.int64) -> np.ndarray:
    return unpack_rows(packed, 1, dtype)[:, 0]


def _split_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, block_bytes):
        words = split_words(batch["text"])
        # Store the codes as four byte planes, since the high-order planes compress very well.
        byte_planes = words.codes.astype("<i4").view(np.uint8).reshape(-1, 4).T
        yield pa.record_batch(
            {
                "doc_ids": to_list_array(batch["doc_id"]),
                "lengths": to_list_array(np.diff(words.offsets)),
                "vocabulary": to_list_array(words.vocabulary.view(np.int64)),
                "codes": [byte_planes.tobytes()],
                "n_words": [len(words.codes)],
            }
        )


def _hash_block_ngrams(
    block: pa.StructScalar, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end positions and hashes of a block's n-grams, excluding those that span documents."""
    codes = (
        np.frombuffer(block["codes"].as_buffer(), np.uint8)
        .reshape(4, -1)
        .T.ravel()
        .view("<i4")
    )
    word_hashes = block["vocabulary"].values.to_numpy().view(np.uint64)[codes]
    ends = np.flatnonzero(
        positions_within_runs(block["lengths"].values.to_numpy()) >= order - 1
    )
    return ends, hash_ngrams(word_hashes, order).view(np.int64)[ends - (order - 1)]


def _assign_shards(ngrams: np.ndarray, shards: int) -> np.ndarray:
    """Range-partition n-grams by hash, so that sorted n-grams get non-decreasing shard ids."""
    return ((ngrams >> 32) + 2**31) * shards >> 32


def _explode_blocks(
    order: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_struct_array()):
        ngrams, counts = np.unique(
            _hash_block_ngrams(block, order)[1], return_counts=True
        )
        yield _partition_by_shard(
            block["block_id"],
            block["region"].as_py(),
            shards,
            ngrams,
            counts.astype(np.int32),
        )


def _partition_by_shard(
    block_id: pa.Scalar,
    region: int,
    shards: int,
    ngrams: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    shard_ids = _assign_shards(ngrams, shards)
    starts = lengths_to_offsets(run_lengths(shard_ids))[:-1]
    return pa.record_batch(
        {
            "shard": region * shards + shard_ids[starts],
            "block_id": pa.repeat(block_id, len(starts)),
            "first": starts,
            "ngrams": pack_rows(ngrams, starts),
            "counts": pack_rows(counts, starts),
        }
    )


def _sum_shard_counts(rows: pa.Table, min_count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's sorted n-grams and total counts. Input counts are int32 from blocks and int64 from regions."""
    ngrams = _unpack_column(rows["ngrams"])
    counts = _unpack_column(rows["counts"], np.uint8)
    entries = pa.table(
        {
            "ngram": ngrams,
            "count": counts.view(_COUNT_DTYPES[len(counts) // len(ngrams)]),
        }
    )
    totals = entries.group_by("ngram", use_threads=False).aggregate([("count", "sum")])
    ngrams = totals["ngram"].to_numpy()
    counts = totals["count_sum"].to_numpy()
    frequent_indices = np.flatnonzero(counts >= min_count)
    frequent_indices = frequent_indices[np.argsort(ngrams[frequent_indices])]
    return ngrams[frequent_indices], counts[frequent_indices]


def _merge_shard(
    shards_per_parent: int, parent_shards: int, rows: pa.Table
) -> pa.Table:
    shard = rows["shard"][0]
    return pa.table(
        _partition_by_shard(
            shard,
            shard.as_py() // shards_per_parent,
            parent_shards,
            *_sum_shard_counts(rows, 1),
        )
    )


def _build_count_table(rows: pa.Table, min_count: int) -> pa.Table:
    ngrams, counts = _sum_shard_counts(rows, min_count)
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "ngrams": to_list_array(ngrams),
            "counts": to_list_array(counts),
        }
    )


def _matches_to_count_table(merged: pa.Table, matches: pa.Table) -> pa.Table:
    ngrams = _unpack_column(merged.sort_by("first")["ngrams"])
    return pa.table(
        {
            "shard": merged["block_id"][:1],
            "ngrams": to_list_array(ngrams),
            "counts": to_list_array(_unpack_matched_counts(matches)),
        }
    )


def _unpack_matched_counts(matches: pa.Table) -> np.ndarray:
    """Return the counts of a block's distinct n-grams, ordered by n-gram hash."""
    matches = matches.sort_by("first")
    counts = _unpack_column(matches["counts"], np.uint8).astype(np.int64)
    counts[counts == _LARGE_COUNT_SENTINEL] = _unpack_column(matches["large_counts"])
    return counts


def _join_counts(rows: pa.Table, table: pa.Table) -> pa.Table:
    """Look up each n-gram of ``rows`` in the count table, defaulting to zero if it is missing."""
    known_ngrams = _flatten_to_numpy(table["ngrams"])
    indices = (
        pc.index_in(_unpack_column(rows["ngrams"]), pa.array(known_ngrams))
        .fill_null(len(known_ngrams))
        .to_numpy()
    )
    counts = np.append(_flatten_to_numpy(table["counts"]), 0)[indices]
    starts = lengths_to_offsets(pc.binary_length(rows["ngrams"]).to_numpy() // 8)[:-1]
    large_indices = np.flatnonzero(counts >= _LARGE_COUNT_SENTINEL)
    return pa.table(
        {
            "block_id": rows["block_id"],
            "first": rows["first"],
            "counts": pack_rows(
                counts.clip(max=_LARGE_COUNT_SENTINEL).astype(np.uint8), starts
            ),
            "large_counts": pack_rows(
                counts[large_indices], np.searchsorted(large_indices, starts)
            ),
        }
    )


def _counts_by_word(
    block: pa.StructScalar,
    matches: pa.Table,
    order: int,
    doc_indices: np.ndarray,
    leave_one_out: bool,
) -> np.ndarray:
    """For each word in a block, return the count of the n-gram ending at that word."""
    ends, ngrams = _hash_block_ngrams(block, order)
    sort_indices = stable_argsort(ngrams)
    ends = ends[sort_indices]
    ngrams = ngrams[sort_indices]
    totals = np.repeat(
        _unpack_matched_counts(matches.filter(matches["order"].to_numpy() == order)),
        run_lengths(ngrams),
    )
    if leave_one_out:
        in_doc_counts = run_lengths(ngrams, doc_indices[ends])
        totals -= np.repeat(in_doc_counts, in_doc_counts)
    counts = np.zeros(len(doc_indices), np.int64)
    counts[ends] = totals.clip(min=0)
    return counts


def _sum_scores(
    rows: pa.Table,
    matches: pa.Table,
    max_order: int,
    n_words: int,
    penalty: float,
    leave_one_out: bool,
) -> pa.Table:
    """Sum the log scores per document. Words default to unseen, and the highest order with a non-zero count is used."""
    block = rows.to_struct_array()[0]
    lengths = block["lengths"].values.to_numpy()
    doc_indices = np.repeat(np.arange(len(lengths)), lengths)
    context_counts = (n_words - lengths * leave_one_out)[doc_indices]
    relative_freqs = 1 / (context_counts + 1)
    matched_order = np.zeros(len(doc_indices), np.int8)
    for order in range(1, max_order + 1):
        counts = _counts_by_word(block, matches, order, doc_indices, leave_one_out)
        np.divide(counts, context_counts, out=relative_freqs, where=counts > 0)
        matched_order[counts > 0] = order
        context_counts = np.roll(counts, 1).clip(min=1)
    backoff_steps = (
        np.minimum(positions_within_runs(lengths) + 1, max_order) - matched_order
    )
    log_scores = np.bincount(
        doc_indices,
        np.log(relative_freqs) + backoff_steps * math.log(penalty),
        len(lengths),
    )
    return pa.table(
        {
            "doc_id": block["doc_ids"].values,
            "n_words": lengths,
            "n_unseen": np.bincount(
                doc_indices[matched_order == 0], minlength=len(lengths)
            ),
            "log_score": log_scores.astype(np.float64),
        }
    )
