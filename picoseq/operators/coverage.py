"""Depth of coverage along the genome, as stretches of constant depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from picoseq.session import cut_lineage

# Chromosomes are cut into tiles of so many bases, so that no task has to sort a whole one.
TILE = 1 << 20


def depth_stretches(spans: DataFrame, by: list[str]) -> DataFrame:
    """Maximal stretches (``start`` to ``end``) of equal ``depth`` above 0, for each value of ``by``.

    ``spans`` has ``by``, ``start`` and ``end`` (its last base) and ``n``, how often it counts.
    Depth only changes where spans start or have ended. What a tile needs of the others is
    the depth before it and the next change after it.
    """
    start = F.struct(F.col("start").alias("at"), F.col("n").alias("change"))
    after = F.struct((F.col("end") + 1).alias("at"), (-F.col("n")).alias("change"))
    changes = spans.select(*by, F.inline(F.array(start, after))).groupBy(*by, "at").agg(F.sum("change").alias("change"))
    changes = cut_lineage(changes.filter("change != 0").withColumn("tile", F.floor(F.col("at") / TILE)))
    along = Window.partitionBy(*by).orderBy("tile")
    tiles = (
        changes.groupBy(*by, "tile")
        .agg(F.sum("change").alias("sum"), F.min("at").alias("first"))
        .select(*by, "tile", (F.sum("sum").over(along) - F.col("sum")).alias("before"), F.lead("first").over(along).alias("next"))
    )
    inside = Window.partitionBy(*by, "tile").orderBy("at")
    return (
        changes.join(tiles, [*by, "tile"])
        .select(
            *by,
            F.col("at").cast("long").alias("start"),
            (F.coalesce(F.lead("at").over(inside), "next") - 1).cast("long").alias("end"),
            (F.col("before") + F.sum("change").over(inside)).alias("depth"),
        )
        .filter("depth > 0")
    )
