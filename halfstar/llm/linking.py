"""Group similar items from hash buckets into classes, without missing links in oversized buckets.

Two nodes are linked if they share a bucket and satisfy a match predicate. Classes are the connected components.

1. Compare each bucket member with the bucket's most central node, the one with the largest total bucket size. In a
   cluster of near-duplicates this node is closest to the original, so about one comparison per member links them all.
2. A bucket with many members outside its largest class may contain more clusters. To link those just as cheaply,
   split it recursively on additional fingerprint parts (Bawa, Condie and Ganesan 2005).
3. In each original bucket, compare all members that are still in different classes, in tiles of bounded size. The
   first two steps are therefore only optimisations. Distinct texts that share a template cost one sketch comparison
   per pair, unless the caller supplies an index for such buckets, such as the one in :mod:`halfstar.llm.crowds`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from halfstar.llm.components import connected_components
from halfstar.llm.staging import (
    coalesce_by_source_size,
    bloom_prefilter,
    stage,
    stage_with_cleanup,
)
from halfstar.operators.lookup import lookup_join

PairPredicate = Callable[[Column, Column], Column]

OVERSIZED_BUCKET_THRESHOLD = 24
_TILE_SIDE = 2048
# Number of additional fingerprint parts used to split an oversized bucket at each level. The final split uses all parts.
_SPLIT_WIDTHS = (1, 3, 9)


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """Keep the (``node_id``, ``bucket_id``) rows of buckets with multiple nodes, and add the node count as ``size``."""

    def build_members() -> DataFrame:
        sizes = stage(
            buckets.groupBy("bucket_id")
            .agg(count("*").alias("size"))
            .filter(col("size") > 1)
        )
        return lookup_join(
            stage(bloom_prefilter(buckets, sizes, "bucket_id")),
            "inner",
            bucket_id=sizes,
        )

    return stage_with_cleanup(buckets.sparkSession, build_members)


def similarity_classes(
    members: DataFrame,
    nodes: DataFrame,
    may_match: PairPredicate,
    matches: PairPredicate,
    link_crowds: Callable[[DataFrame], DataFrame] | None = None,
    **derived: Column,
) -> DataFrame:
    """Return ``node_id`` and ``root_id``, the smallest node ID in its class, for every non-root node.

    ``members`` is the output of :func:`shared_buckets`. ``nodes`` is a materialised table with one row per member node:
    ``node_id``, a compact ``sketch``, its fingerprint ``parts`` (the same number for every node) and its ``content``.
    Two nodes in a bucket are linked if their sketches satisfy ``may_match`` and their contents satisfy ``matches``.
    ``derived`` columns are computed from the stored columns on demand, only for the nodes that need them. The optional
    ``link_crowds`` callback takes the members of buckets with many classes and returns the pairs of classes to link.
    """

    def materialize(df: DataFrame) -> DataFrame:
        return stage(coalesce_by_source_size(df, members))

    def filter_pairs(
        pairs: DataFrame, col_name: str, predicate: PairPredicate
    ) -> DataFrame:
        left, right = (
            _select_node_values(nodes, derived, col_name, pairs.select(id_col))
            for id_col in ("node_id", "other_id")
        )
        joined = lookup_join(
            pairs,
            "inner",
            node_id=left,
            other_id=right.toDF("other_id", f"other_{col_name}"),
        )
        # Materialise the predicate as a column so it is evaluated once per pair rather than inside the join.
        evaluated = joined.select(
            *pairs.columns,
            predicate(col(col_name), col(f"other_{col_name}")).alias("passes"),
        )
        return (
            stage(coalesce_by_source_size(evaluated, nodes))
            .filter("passes")
            .drop("passes")
        )

    def find_unresolved_members(roots: DataFrame) -> DataFrame:
        with_class = members.join(roots, "node_id", "left").withColumn(
            "class", coalesce_root_id("node_id")
        )
        return _filter_multiclass_members(
            materialize(with_class.drop("size", "root_id"))
        )

    def merge_classes(
        roots: DataFrame, tiled: DataFrame, *known_links: DataFrame
    ) -> DataFrame:
        with_sketch = materialize(
            tiled.join(nodes.select("node_id", "sketch"), "node_id")
        )
        matched_pairs = filter_pairs(
            materialize(_generate_candidate_pairs(with_sketch, may_match).distinct()),
            "content",
            matches,
        )
        links = reduce(
            DataFrame.unionByName,
            known_links,
            matched_pairs.select("class", "other_class"),
        )
        class_roots = connected_components(links.toDF("node_id", "other_id"))
        remapped = lookup_join(
            roots.toDF("node_id", "family_id"),
            family_id=class_roots.toDF("family_id", "root_id"),
        )
        return materialize(
            remapped.select(
                "node_id", coalesce_root_id("family_id").alias("root_id")
            ).unionByName(class_roots)
        )

    with_representative = lookup_join(
        members, "inner", bucket_id=materialize(_select_bucket_representatives(members))
    )
    initial_pairs = materialize(
        with_representative.filter(col("node_id") != col("other_id"))
        .select("node_id", "other_id")
        .distinct()
    )
    components = connected_components(
        filter_pairs(
            filter_pairs(initial_pairs, "sketch", may_match), "content", matches
        )
    )

    unresolved = find_unresolved_members(components)
    members_to_refine = unresolved.filter(col("outsiders") > _TILE_SIDE).select(
        "node_id", "bucket_id", "class"
    )
    if not members_to_refine.isEmpty():
        components = merge_classes(
            components,
            reduce(
                DataFrame.unionByName,
                _iter_refined_buckets(members_to_refine, nodes, **derived),
            ),
        )
        unresolved = find_unresolved_members(components)
    is_oversized = col("outsiders") > OVERSIZED_BUCKET_THRESHOLD
    tile_without_split = partial(_assign_tiles, is_split=lit(False))
    if link_crowds is None or unresolved.filter(is_oversized).isEmpty():
        return merge_classes(components, tile_without_split(unresolved))
    oversized_links = link_crowds(
        tile_without_split(unresolved.filter(is_oversized)).drop("rows", "columns")
    )
    return merge_classes(
        components,
        tile_without_split(unresolved.filter(~is_oversized)),
        oversized_links,
    )


def coalesce_root_id(node_col: str) -> Column:
    """Return a node's class ID after a left join with the result of :func:`similarity_classes`."""
    return coalesce("root_id", node_col)


def _select_node_values(
    nodes: DataFrame, derived: dict[str, Column], col_name: str, node_ids: DataFrame
) -> DataFrame:
    """Select ``node_id`` and ``col_name`` for the given nodes, plus any Bloom filter false positives."""
    prefiltered = bloom_prefilter(nodes, node_ids.toDF("node_id"), "node_id")
    return prefiltered.select(
        "node_id", derived.get(col_name, col(col_name)).alias(col_name)
    )


def _select_bucket_representatives(members: DataFrame) -> DataFrame:
    centrality = members.groupBy("node_id").agg(F.sum("size").alias("centrality"))
    representative = F.max(struct("centrality", "node_id")).node_id.alias("other_id")
    return (
        coalesce_by_source_size(members.join(centrality, "node_id"), members)
        .groupBy("bucket_id")
        .agg(representative)
    )


def _iter_refined_buckets(
    members: DataFrame, nodes: DataFrame, **derived: Column
) -> Iterator[DataFrame]:
    """Yield progressively finer tiled buckets, level by level, covering a linear number of the most likely pairs.

    This only resolves pairs early. Pairs separated by a split are still compared later in their original bucket.
    """
    max_level = len(_SPLIT_WIDTHS) + 1
    for level in range(max_level + 1):
        is_split = (col("size") > OVERSIZED_BUCKET_THRESHOLD) & (level < max_level)
        unresolved = _filter_multiclass_members(members)
        yield _assign_tiles(unresolved, is_split)
        oversized = unresolved.filter(is_split)
        if oversized.isEmpty():
            return
        with_parts = oversized.join(
            _select_node_values(nodes, derived, "parts", oversized.select("node_id")),
            "node_id",
        )
        members = stage(
            coalesce_by_source_size(
                with_parts.select("node_id", _sub_bucket_id(level), "class"), unresolved
            )
        )


def _assign_tiles(mixed: DataFrame, is_split: Column) -> DataFrame:
    """Add the tile grid dimensions and an ``is_active`` flag to the members of multi-class buckets.

    Active members are compared with all other members of their bucket. All members outside the largest class are
    active, except in a bucket that is split further, where only one sampled member is.
    """
    is_outside_largest_class = col("class") != col("largest")
    return mixed.select(
        "node_id",
        "bucket_id",
        "class",
        when(is_split, col("node_id") == col("drawn"))
        .otherwise(is_outside_largest_class)
        .alias("is_active"),
        when(is_split, 1).otherwise(ceil(col("outsiders") / _TILE_SIDE)).alias("rows"),
        ceil(col("size") / _TILE_SIDE).alias("columns"),
    )


def _filter_multiclass_members(members: DataFrame) -> DataFrame:
    return stage(
        coalesce_by_source_size(
            lookup_join(
                members, "inner", bucket_id=_summarize_multiclass_buckets(members)
            ),
            members,
        )
    )


def _summarize_multiclass_buckets(members: DataFrame) -> DataFrame:
    """Return one row per bucket that contains multiple classes.

    Each row has the bucket's ``size``, its ``largest`` class, the number of members outside that class
    (``outsiders``) and one pseudo-randomly sampled node (``drawn``).
    """
    sample_key = col("node_id").bitwiseXOR(col("bucket_id"))
    class_stats = members.groupBy("bucket_id", "class").agg(
        count("*").alias("size"), F.min(sample_key).alias("lot")
    )
    bucket_stats = class_stats.groupBy("bucket_id").agg(
        F.sum("size").alias("size"),
        max_by("class", "size").alias("largest"),
        (F.sum("size") - F.max("size")).alias("outsiders"),
        F.min("lot").bitwiseXOR(col("bucket_id")).alias("drawn"),
    )
    return stage(
        coalesce_by_source_size(bucket_stats.filter(col("outsiders") > 0), members)
    )


def _sub_bucket_id(level: int) -> Column:
    """Hash the bucket ID with a slice of the fingerprint parts to get the sub-bucket ID for ``level``.

    The slice offset varies by bucket, so a pair separated by one split can still collide in another.
    """
    n_parts = size("parts")
    width = lit(_SPLIT_WIDTHS[level]) if level < len(_SPLIT_WIDTHS) else n_parts
    selected_parts = F.slice(
        concat("parts", "parts"), pmod("bucket_id", n_parts).cast("int") + 1, width
    )
    return xxhash64("bucket_id", selected_parts).alias("bucket_id")


def _generate_candidate_pairs(tiled: DataFrame, may_match: PairPredicate) -> DataFrame:
    """Pair each active member with the members of other classes in its bucket whose sketches satisfy ``may_match``."""

    def hash_to_tile(count_col: str) -> Column:
        return pmod(xxhash64("node_id"), count_col)

    def explode_tiles(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    active_members = tiled.filter("is_active").select(
        "bucket_id",
        hash_to_tile("rows").alias("row"),
        explode_tiles("columns").alias("column"),
        "node_id",
        "class",
        "sketch",
    )
    all_members = tiled.select(
        "bucket_id",
        explode_tiles("rows").alias("row"),
        hash_to_tile("columns").alias("column"),
        col("node_id").alias("other_id"),
        col("class").alias("other_class"),
        col("sketch").alias("other_sketch"),
        col("is_active").alias("other_is_active"),
    )
    node_class = col("class")
    other_class = col("other_class")
    should_compare = when(col("other_is_active"), node_class > other_class).otherwise(
        node_class != other_class
    )
    pairs = active_members.join(all_members, ["bucket_id", "row", "column"])
    candidates = pairs.filter(
        when(should_compare, may_match(col("sketch"), col("other_sketch")))
    )
    return candidates.select(
        greatest("node_id", "other_id").alias("node_id"),
        least("node_id", "other_id").alias("other_id"),
        greatest(node_class, other_class).alias("class"),
        least(node_class, other_class).alias("other_class"),
    )
