"""Connected components using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from halfstar.llm.staging import coalesce_by_source_size, stage
from halfstar.operators.lookup import lookup_join


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node of a (``node_id``, ``other_id``) edge list to ``root_id``, the smallest id in its component.

    Root nodes are omitted from the result. In each iteration, every node takes its smallest neighbour as its parent and
    both endpoints of every edge move to their parents (Liu and Tarjan 2019), which halves all path lengths. No step
    collects a node's neighbours, so components can be arbitrarily large.
    """
    edges = stage(
        coalesce_by_source_size(_canonicalize_edges(input_edges), input_edges)
    )
    while not _is_star_forest(edges):
        parents = coalesce_by_source_size(
            edges.groupBy("node_id").agg(F.min("other_id").alias("parent")), edges
        )
        edges_with_parents = lookup_join(
            edges, node_id=parents, other_id=parents.toDF("other_id", "other_parent")
        )
        is_parent_edge = col("other_id") == col("parent")
        rewired_edges = coalesce_by_source_size(edges_with_parents, edges).select(
            when(is_parent_edge, col("node_id"))
            .otherwise(col("parent"))
            .alias("node_id"),
            coalesce("other_parent", "other_id").alias("other_id"),
        )
        edges = stage(
            coalesce_by_source_size(_canonicalize_edges(rewired_edges), edges)
        )
    return edges.toDF("node_id", "root_id")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(
        posexplode(array("other_id", "node_id")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_larger").alias("has_parent"), count("*").alias("degree")
    )
    return (
        coalesce_by_source_size(degrees, edges)
        .filter((col("has_parent") == 1) & (col("degree") > 1))
        .isEmpty()
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from the larger id to the smaller, and deduplicate."""
    endpoint_cols = ("node_id", "other_id")
    non_loop_edges = edges.filter(col("node_id") != col("other_id"))
    return non_loop_edges.select(
        greatest(*endpoint_cols).alias("node_id"),
        least(*endpoint_cols).alias("other_id"),
    ).distinct()
