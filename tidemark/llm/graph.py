"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links(a, b)`; a component is its smallest node.

    Each pass points a node's neighbours at the smallest node in reach. The minimum is taken
    with a map-side combined aggregate, so a node with very many links costs no single task.
    """
    links = materialize(_normal(_lower_star(_normal(links))))
    while not _is_flat(links):
        links = materialize(_normal(_lower_star(_normal(_upper_star(links)))))
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _is_flat(links: DataFrame) -> bool:
    """Whether every node has one link, to a root without a link of its own."""
    total, nodes = links.agg(F.count("*"), F.count_distinct("a")).first()
    inner = links.join(links.select(F.col("a").alias("b")), "b", "left_semi")
    return total == nodes and inner.isEmpty()


def _normal(links: DataFrame) -> DataFrame:
    """Each link once, larger node first."""
    return (
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    )


def _upper_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest node among it and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _lower_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionByName(least.select("a", F.col("root").alias("b")))
