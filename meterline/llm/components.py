"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    posexplode,
    when,
)

from meterline.llm.frames import fits_broadcast, join_salted, store
from meterline.operators.groups import join_groups


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a ``node`` to a smaller ``root``.

    The smallest node itself has no output row. Alternating large-star and small-star steps (Kiveris et al.,
    2014) converge in few iterations, even on long chains. Each step is an aggregation and a join, neither
    increases the edge count, and no task ever collects a node's adjacency list.
    """
    current = store(edges.distinct(), "links")
    while not _is_star_forest(current.rows):
        num_edges = current.rows.count()
        previous = current
        current = store(
            _small_star(_large_star(current.rows, num_edges), num_edges), "links"
        )
        previous.release()
    return current.rows


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root has a root of its own."""
    endpoints_df = edges.select(
        posexplode(array("root", "node")).alias("has_root", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("has_root").alias("has_root"), count("*").alias("links")
    )
    return degrees_df.filter("has_root = 1 AND links > 1").count() == 0


def _large_star(edges: DataFrame, num_edges: int) -> DataFrame:
    """Redirect each edge to the smallest root of its current root, if there is one."""
    return _with_least_root(edges, "root", num_edges).select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame, num_edges: int) -> DataFrame:
    """Connect each node and its other roots to its smallest root."""
    source = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        _with_least_root(edges, "node", num_edges)
        .select(source.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _with_least_root(edges: DataFrame, join_key: str, num_edges: int) -> DataFrame:
    min_roots_df = edges.groupBy(col("node").alias(join_key)).agg(
        F.min("root").alias("least")
    )
    if fits_broadcast(num_edges, 32):
        return join_groups(edges, broadcast(min_roots_df), [join_key])
    return join_salted(edges, min_roots_df, [join_key])
