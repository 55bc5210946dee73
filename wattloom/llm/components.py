"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each edge points from a ``node`` to a smaller ``parent``. Both steps use a min aggregation, which
combines map-side, and a join in which Spark splits skewed keys, so no task has to hold a node's
entire neighbourhood.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.frames import CheckpointFn, saved
from wattloom.operators.joins import join_lookup


def connected_components(
    edges: DataFrame, checkpoint: CheckpointFn = saved
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's smallest node, ``parent``.

    Root nodes get no row. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    ``checkpoint`` materializes the edges after each iteration to truncate their lineage.
    """
    endpoints = edges.columns
    directed = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    )
    edges = checkpoint(directed.where("node > parent").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)).distinct())
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_parents = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("lowest")
    )
    joined = join_lookup(edges, min_parents, ["parent"], "left")
    return joined.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = join_lookup(edges, min_parents, ["node"])
    return joined.select(child.alias("node"), F.col("lowest").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("has_parent", "node")
    )
    not_converged = (F.max("has_parent") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
