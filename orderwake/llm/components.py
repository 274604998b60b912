"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from orderwake.llm.frames import stored, with_group_aggregate


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``input_edges`` has two columns of the same orderable type. The number of iterations is logarithmic in component
    size. Each iteration is materialized, and salting spreads the neighbours of high-degree nodes across all tasks.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = stored(edges.where(col("node") != col("root")).distinct(), "edges")
    step, next_step = _large_star, _small_star
    while not _is_star_forest(edges):
        edges = stored(step(edges).distinct(), "edges")
        step, next_step = next_step, step
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct(col("node").alias("centre"), col("root").alias("neighbour"))
    backward = struct(col("root").alias("centre"), col("node").alias("neighbour"))
    return edges.select(inline(array(forward, backward)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = with_group_aggregate(
        _symmetrize_edges(edges),
        "centre",
        "least",
        F.min,
        "neighbour",
        salt_by="neighbour",
    )
    larger_neighbours = edges_with_min.where(col("neighbour") > col("centre"))
    return larger_neighbours.select(
        col("neighbour").alias("node"), least("centre", "least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    edges_with_min = with_group_aggregate(
        edges, "node", "least", F.min, "root", salt_by="root"
    )
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return edges_with_min.select(source_node.alias("node"), col("least").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    edges_by_node = _symmetrize_edges(edges).groupBy("centre")
    degrees = edges_by_node.agg(
        count("*").alias("degree"),
        bool_or(col("neighbour") < col("centre")).alias("leaf"),
    )
    return degrees.where(col("leaf") & (col("degree") > 1)).count() == 0
