"""Distributed connected components for graphs that may not fit on a single machine."""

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

from freshet.operators.joins import skew_join
from freshet.session import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Root nodes are omitted.

    `input_edges` must have two non-null node columns. Alternates the large-star and small-star
    steps of Kiveris et al. until every component is a star, which takes few iterations even for
    long chains. No step collects a node's neighbours: minima use partial aggregation, and skew
    joins handle high-degree nodes.
    """
    endpoints = greatest(*input_edges.columns).alias("node"), least(
        *input_edges.columns
    ).alias("root")
    edges = materialize(
        input_edges.select(*endpoints).filter("node != root").distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = skew_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = skew_join(edges, _min_neighbours(edges), ["node"])
    return joined.select(node.alias("node"), col("least").alias("root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("upper", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("upper").alias("upper"), count("*").alias("edges")
    )
    return degrees.filter("upper = 1 AND edges > 1").isEmpty()
