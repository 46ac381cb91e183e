"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest id it reaches) for each id that
    a row (``a``, ``b``) links to another.

    Alternating star contraction: each round hangs a node's neighbours on the
    smallest of them, first the smaller ones and then the larger ones, until
    the graph is a set of stars.  Rounds grow with the logarithm of a
    component's size.  Every step is a minimum per node with partial sums and an
    equi-join that adaptive execution may split, so no task holds the
    neighbours of a hub.
    """
    tree = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    tree = reliable_checkpoint(tree.where("node <> other").distinct())
    before = None
    while (now := _fingerprint(tree)) != before:
        before = now
        tree = reliable_checkpoint(_large_star(_small_star(tree)))
    return tree.select("node", F.col("other").alias("component")).union(
        tree.select("other", "other").distinct()
    )


def _small_star(tree: DataFrame) -> DataFrame:
    lowest = tree.groupBy("node").agg(F.min("other").alias("lowest"))
    moved = tree.join(lowest, "node").select(F.col("other").alias("node"), F.col("lowest").alias("other"))
    return moved.where("node <> other").union(lowest).distinct()


def _large_star(tree: DataFrame) -> DataFrame:
    lowest = tree.groupBy(F.col("node").alias("other")).agg(F.min("other").alias("lowest"))
    return tree.join(lowest, "other", "left").select("node", F.coalesce("lowest", "other").alias("other")).distinct()


def _fingerprint(tree: DataFrame) -> tuple:
    return tuple(tree.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())
