"""Similarity join for oversized buckets, where many distinct texts share a template or passage.

Enumerating all pairs would produce a quadratic number of rows. Instead, each bucket is partitioned into tiles with a
bounded word count, and a task returns only the edges that merge two classes. Candidates come from prefix filtering
(Xiao et al. 2008): texts with enough overlap must share one of their rarest words, and template words are the most
frequent.

Each text is replicated to every tile in its row and column, so the replication factor grows with the bucket. Tiles are
therefore processed in multiple passes, each of which releases its replicated data before the next one starts.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    explode,
    floor,
    length,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from halfstar.llm.arrays import lengths_to_offsets, positions_within_runs
from halfstar.llm.staging import coalesce_by_source_size, bloom_prefilter, stage
from halfstar.operators.lookup import lookup_join
from halfstar.operators.sizing import estimated_bytes
from halfstar.session import get_shuffle_partitions

_TILE_WORDS = 2**19
# Each pass shuffles about half the total size of the nodes, or this many bytes, whichever is larger.
_MIN_WAVE_BYTES = 256 * 1024**2

ItemExtractor = Callable[[np.ndarray], np.ndarray]
Test = Callable[[np.ndarray, np.ndarray], bool]


def link_oversized_buckets(
    nodes: DataFrame,
    share: float,
    items_of: ItemExtractor,
    matches: Test,
    members: DataFrame,
) -> DataFrame:
    """Return enough (``class``, ``other_class``) edges to connect all classes that match within these buckets.

    ``members`` has ``node_id``, ``bucket_id``, ``class`` and ``is_active``; inactive members of a bucket share a class.
    A pair is compared only in the first of the ``parts`` it shares, so its other buckets must also be searched.
    ``matches`` must be true only for contents that overlap in at least the fraction ``share`` of the longer one's
    distinct items, as extracted by ``items_of``.
    """
    node_contents = stage(
        bloom_prefilter(nodes, members, "node_id").select(
            "node_id", "parts", "content"
        ),
        wide_rows=True,
    )
    node_sizes = node_contents.select(
        "node_id", (length("content") / 4 + size("parts")).alias("words")
    )

    def count_tiles(word_count_col: str) -> Column:
        return ceil(col(word_count_col) / _TILE_WORDS)

    by_bucket = members.join(node_sizes, "node_id").groupBy("bucket_id")
    bucket_sizes = by_bucket.agg(
        F.sum(when(col("is_active"), col("words"))).alias("active"),
        F.sum("words").alias("all"),
    )
    grids = stage(
        coalesce_by_source_size(
            bucket_sizes.withColumns(
                {"rows": count_tiles("active"), "columns": count_tiles("all")}
            ),
            members,
        )
    )
    replicated_words = grids.agg(
        F.sum(col("all") * col("rows") + col("active") * (col("columns") - 1))
    ).first()[0]
    num_passes = max(
        1,
        math.ceil(
            4
            * (replicated_words or 0)
            / max(_MIN_WAVE_BYTES, estimated_bytes(nodes) // 2)
        ),
    )
    members_with_grid = stage(
        coalesce_by_source_size(
            lookup_join(members, "inner", bucket_id=grids.drop("active", "all")),
            members,
        )
    )
    row, column = (
        pmod(xxhash64("node_id"), dimension) for dimension in ("rows", "columns")
    )
    tile = col("tile")
    num_columns = col("columns")
    column_tiles = sequence(column, col("rows") * num_columns - 1, num_columns)
    row_tiles = sequence(row * num_columns, (row + 1) * num_columns - 1)
    assigned_tiles = when(
        col("is_active"), array_union(column_tiles, row_tiles)
    ).otherwise(column_tiles)
    is_probe = col("is_active") & (floor(tile / num_columns) == row)
    role_cols = (
        "tile",
        is_probe.alias("asks"),
        (tile % num_columns == column).alias("answers"),
    )
    find_edges = partial(_find_tile_links, share, items_of, matches)
    # Fix the partition count: Spark would coalesce by compressed size, which is a poor proxy for the work in a tile.
    num_partitions = max(
        members.sparkSession.sparkContext.defaultParallelism,
        get_shuffle_partitions(members.sparkSession),
    )

    def run_pass(pass_index: int) -> DataFrame:
        pass_tiles = F.filter(
            assigned_tiles,
            lambda tile_id: pmod(xxhash64("bucket_id", tile_id), lit(num_passes))
            == pass_index,
        )
        tile_members = members_with_grid.withColumn("tile", explode(pass_tiles)).select(
            *members.columns, *role_cols
        )
        by_tile = (
            tile_members.join(node_contents, "node_id")
            .repartition(num_partitions, "bucket_id", "tile")
            .groupBy("bucket_id", "tile")
        )
        return stage(
            by_tile.applyInArrow(
                lambda table: find_edges(table), "class bigint, other_class bigint"
            )
        )

    return reduce(DataFrame.unionByName, map(run_pass, range(num_passes)))


def _find_tile_links(
    share: float, items_of: ItemExtractor, matches: Test, tile: pa.Table
) -> pa.Table:
    is_probe, is_indexed, is_active, classes = (
        tile[name].to_numpy() for name in ("asks", "answers", "is_active", "class")
    )
    parts = tile["parts"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    texts = [
        np.frombuffer(content.as_buffer(), np.uint32) for content in tile["content"]
    ]
    sizes = np.array(list(map(len, texts)))
    min_overlap = np.ceil(sizes * share - 1e-9)
    offsets = lengths_to_offsets(sizes)
    ranks, text_indices = _rank_items_by_frequency(list(map(items_of, texts)), sizes)
    # If an item is the rarest that two texts share, their overlap is bounded by its `max_overlap` in either text.
    max_overlap = sizes[text_indices] - positions_within_runs(sizes)
    is_prefix = max_overlap >= min_overlap[text_indices]
    postings = np.flatnonzero(is_prefix & is_indexed[text_indices])
    postings = postings[np.argsort(ranks[postings])]
    posting_offsets = lengths_to_offsets(
        np.bincount(ranks[postings], minlength=len(ranks))
    )

    components = classes.copy()
    in_probe = np.zeros(len(ranks), bool)
    edges = []
    for probe in np.flatnonzero(is_probe):
        probe_positions = np.arange(offsets[probe], offsets[probe + 1])
        prefix = probe_positions[is_prefix[probe_positions]]
        hit_counts = posting_offsets[ranks[prefix] + 1] - posting_offsets[ranks[prefix]]
        hits = postings[
            np.repeat(posting_offsets[ranks[prefix]], hit_counts)
            + positions_within_runs(hit_counts)
        ]
        can_match = (max_overlap[hits] >= min_overlap[probe]) & (
            np.repeat(max_overlap[prefix], hit_counts)
            >= min_overlap[text_indices[hits]]
        )
        candidates = np.unique(text_indices[hits[can_match]])
        candidates = candidates[
            (components[candidates] != components[probe])
            & (~is_active[candidates] | (classes[candidates] < classes[probe]))
        ]
        candidates = candidates[
            parts[probe, (parts[candidates] == parts[probe]).argmax(axis=1)]
            == tile["bucket_id"][0].as_py()
        ]
        if not len(candidates):
            continue
        in_probe[ranks[probe_positions]] = True
        is_shared = in_probe[
            ranks[
                np.repeat(offsets[candidates], sizes[candidates])
                + positions_within_runs(sizes[candidates])
            ]
        ]
        in_probe[ranks[probe_positions]] = False
        overlap_margin = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        overlap_margin = overlap_margin - np.maximum(
            min_overlap[candidates], min_overlap[probe]
        )
        for candidate in candidates[
            np.argsort(-overlap_margin)[: np.count_nonzero(overlap_margin >= 0)]
        ]:
            if components[candidate] != components[probe] and matches(
                texts[probe], texts[candidate]
            ):
                edges.append((classes[probe], classes[candidate]))
                components[components == components[candidate]] = components[probe]
    return pa.table(
        dict(
            zip(
                ("class", "other_class"),
                np.array(edges, np.int64).reshape(-1, 2).T,
                strict=True,
            )
        )
    )


def _rank_items_by_frequency(
    items: list[np.ndarray], sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the items' frequency ranks (rarest is lowest), sorted within each text, and the text index of each."""
    _, codes, counts = np.unique(
        np.concatenate(items), return_inverse=True, return_counts=True
    )
    ranks = np.empty(len(counts), np.int64)
    ranks[np.argsort(counts)] = np.arange(len(counts))
    text_indices = np.repeat(np.arange(len(sizes)), sizes)
    return np.sort(text_indices << 32 | ranks[codes]) & 2**32 - 1, text_indices
