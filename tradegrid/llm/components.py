"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Neither step increases the number of edges. Together they turn every component into a star graph in a
number of iterations that grows with the logarithm of its size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    when,
)

from tradegrid.operators.joins import salted_join
from tradegrid.session import release_materialized, materialize


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's lowest neighbour. Salted because star centres are hot keys."""
    lowest_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    joined = salted_join(edges, lowest_neighbours, ["low"], col("high"))
    return joined.select(
        "high",
        coalesce("lowest", "low").alias("low"),
        isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the lowest of them."""
    is_lowest = col("low") == col("lowest")
    return edges.join(_lowest_neighbours(edges), "high").select(
        when(is_lowest, col("high")).otherwise(col("low")).alias("high"),
        col("lowest").alias("low"),
        (col("moved") | ~is_lowest).alias("moved"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` (``a``, ``b``) to its ``root``, the smallest node in its component.

    Root nodes are omitted from the result. Edges are undirected and may contain duplicates; self-loops and
    edges with a null endpoint are ignored.
    """
    endpoints = greatest("a", "b").alias("high"), least("a", "b").alias("low")
    current = materialize(
        edges.where(col("a") != col("b")).select(*endpoints).distinct()
    )
    changed = not current.isEmpty()
    while changed:
        large_star_edges = materialize(_large_star(current.select("high", "low")))
        small_star_edges = materialize(
            _small_star(large_star_edges)
            .groupBy("high", "low")
            .agg(bool_or("moved").alias("moved"))
        )
        release_materialized(current, large_star_edges)
        current = small_star_edges
        changed = not small_star_edges.where("moved").isEmpty()
    return current.select(col("high").alias("node"), col("low").alias("root"))


def resolve_roots(parents: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its final ``root`` by pointer jumping.

    ``parents`` maps each node to one ``root``, which may have a parent of its own. Every iteration doubles the path
    length followed. The input must be acyclic; if it is materialized, it is released.
    """
    while True:
        grandparents = parents.select(
            col("node").alias("root"), col("root").alias("further")
        )
        joined = salted_join(
            parents.select("node", "root"), grandparents, ["root"], col("node")
        )
        previous = parents
        parents = materialize(joined.withColumn("root", coalesce("further", "root")))
        release_materialized(previous)
        if parents.dropna(subset="further").isEmpty():
            return parents.select("node", "root")
