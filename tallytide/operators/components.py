"""Distributed connected components for graphs that do not fit on one machine.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). It needs a logarithmic number of iterations even for
long chains, and each step aggregates a minimum per node, so adjacency lists are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, stack, when

from tallytide.operators.joins import with_group_aggregates
from tallytide.workspace import CheckpointChain


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Roots themselves have no row.

    `edges` has two columns, the endpoints of an undirected edge.
    """
    endpoints = edges.columns
    directed_edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    checkpoints = CheckpointChain()
    directed_edges = checkpoints.pin(
        directed_edges.filter(col("node") != col("root")).distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = checkpoints.pin(
            _small_star(checkpoints.pin(_large_star(directed_edges)))
        )
    return directed_edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    endpoints = stack(lit(2), "node", "root", "root", "node")
    return edges.select(endpoints.alias("centre", "neighbour"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = with_group_aggregates(
        _symmetrize_edges(edges), ["centre"], least=F.min("neighbour")
    )
    larger_neighbours = edges_with_min.filter(col("neighbour") > col("centre"))
    return larger_neighbours.select(
        col("neighbour").alias("node"), least("centre", "least").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_aggregates(edges, ["node"], least=F.min("root"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return edges_with_min.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    grouped_edges = _symmetrize_edges(edges).groupBy("centre")
    degrees = grouped_edges.agg(
        count("*").alias("degree"), F.min("neighbour").alias("least")
    )
    return degrees.filter(
        (col("least") < col("centre")) & (col("degree") > 1)
    ).isEmpty()
