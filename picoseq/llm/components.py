"""Connected components of a large set of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from picoseq.session import cut_lineage


def by_hash(node: str) -> Column:
    return F.struct(F.xxhash64(node).alias("hash"), F.col(node).alias("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """Name the component of every node that has a link: ``node``, ``root``.

    ``links`` has two long columns, ``a`` and ``b``. In each round every node
    moves to its smallest neighbour and the links are redrawn between the
    places moved to; links inside one place disappear. The smallest node of a
    component never moves, so it is where all of them end. Nodes are compared
    by hash, which makes the number of links fall by a constant factor in each
    round whatever the order of the ids, chains included.

    Each round takes the minimum per node before rows are shuffled, so a node
    with very many links is no hot spot. Links to oneself are ignored; null
    nodes are not allowed.
    """
    links = cut_lineage(links.filter("a != b").distinct())
    moves = []
    while not links.isEmpty():
        both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
        nearest = both.groupBy("a").agg(F.min(by_hash("b")).alias("near"))
        move = cut_lineage(
            nearest.select(
                F.col("a").alias("node"), F.least(by_hash("a"), F.col("near"))["node"].alias("root")
            )
        )
        moves.append(move)
        redrawn = links.join(move.toDF("a", "to_a"), "a").join(move.toDF("b", "to_b"), "b")
        links = cut_lineage(
            redrawn.filter("to_a != to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct()
        )
    if not moves:
        return links.toDF("node", "root")
    roots = moves.pop()
    while moves:
        # A node that stopped having links keeps the place it had reached.
        later = roots.toDF("root", "last")
        roots = moves.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return roots
