"""Interval joins on 1-based closed intervals, planned as binned equi-joins.

A bare range predicate makes Spark compare all pairs on a chromosome. Here
both sides are exploded over the fixed-width bins they touch and equi-joined
on ``(chrom, bin)``; a pair is kept only in the bin holding the start of the
shared stretch, so every overlapping pair comes out exactly once without a
``distinct``. Long intervals touch more bins; the bin width is an argument.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from picoseq.operators.ordering import BUCKET, running_max

BIN_WIDTH = 50_000


def _binned(df: DataFrame, prefix: str, width: int) -> DataFrame:
    s, e = F.col(f"{prefix}start"), F.col(f"{prefix}end")
    return df.withColumn(
        f"_{prefix}bin",
        F.explode(F.sequence(F.floor(s / F.lit(width)), F.floor(e / F.lit(width)))),
    )


def strands_compatible(a: Column, b: Column) -> Column:
    """Equal strands, or either unknown ('.', '*' or null)."""
    unknown_a = a.isNull() | a.isin(".", "*")
    unknown_b = b.isNull() | b.isin(".", "*")
    return unknown_a | unknown_b | (a == b)


def overlap_join(
    a: DataFrame,
    b: DataFrame,
    strand: str = "compatible",
    width: int = BIN_WIDTH,
    a_prefix: str = "a_",
    b_prefix: str = "b_",
) -> DataFrame:
    """Inner join of overlapping intervals, each pair once.

    ``a`` and ``b`` must carry ``{prefix}chrom``, ``{prefix}start``,
    ``{prefix}end`` and ``{prefix}strand`` (with prefixes ``a_``/``b_`` by
    default) and otherwise distinct column names. ``strand`` is
    'compatible' (equal or either unknown), 'same' (equal, with unknown on
    the ``b`` side accepted) or 'any'. Adds ``shared``, the number of common
    bases.
    """
    ab = _binned(a, a_prefix, width)
    bb = _binned(b, b_prefix, width)
    a_s, a_e = F.col(f"{a_prefix}start"), F.col(f"{a_prefix}end")
    b_s, b_e = F.col(f"{b_prefix}start"), F.col(f"{b_prefix}end")
    cond = (
        (F.col(f"{a_prefix}chrom") == F.col(f"{b_prefix}chrom"))
        & (F.col(f"_{a_prefix}bin") == F.col(f"_{b_prefix}bin"))
        & (a_s <= b_e)
        & (b_s <= a_e)
        & (F.col(f"_{a_prefix}bin") == F.floor(F.greatest(a_s, b_s) / F.lit(width)))
    )
    if strand == "compatible":
        cond = cond & strands_compatible(F.col(f"{a_prefix}strand"), F.col(f"{b_prefix}strand"))
    elif strand == "same":
        bs = F.col(f"{b_prefix}strand")
        cond = cond & ((F.col(f"{a_prefix}strand") == bs) | bs.isNull() | bs.isin(".", "*"))
    joined = ab.join(bb, cond, "inner").drop(f"_{a_prefix}bin", f"_{b_prefix}bin")
    return joined.withColumn("shared", F.least(a_e, b_e) - F.greatest(a_s, b_s) + 1)


def _prefixed(df: DataFrame, prefix: str, keep: list[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in keep])


def overlapping(a: DataFrame, b: DataFrame, key: str, width: int = BIN_WIDTH) -> DataFrame:
    """Rows of ``a`` (identified by ``key``) overlapping any row of ``b``, once each."""
    pa = _prefixed(a, "a_", [key, "chrom", "start", "end", "strand"])
    pb = _prefixed(b, "b_", ["chrom", "start", "end", "strand"])
    hits = overlap_join(pa, pb, width=width).select(F.col("a_" + key).alias(key))
    return a.join(hits, key, "left_semi")


def non_overlapping(a: DataFrame, b: DataFrame, key: str, width: int = BIN_WIDTH) -> DataFrame:
    """Rows of ``a`` overlapping no row of ``b``: the complement of :func:`overlapping`."""
    pa = _prefixed(a, "a_", [key, "chrom", "start", "end", "strand"])
    pb = _prefixed(b, "b_", ["chrom", "start", "end", "strand"])
    hits = overlap_join(pa, pb, width=width).select(F.col("a_" + key).alias(key))
    return a.join(hits, key, "left_anti")


def remove_shadowed(a: DataFrame, b: DataFrame, key: str, width: int = BIN_WIDTH) -> DataFrame:
    """Rows of ``a`` overlapping no row of ``a`` that itself overlaps ``b``.

    Two hops, not a closure: the rows of ``a`` hit by ``b`` are removed, and so
    are rows that touch one of those; a row touching only a removed second-hop
    row stays.
    """
    first = overlapping(a, b, key, width)
    return non_overlapping(a, first, key, width)


def merged_spans(df: DataFrame, by: list[str], bucket: int = BUCKET) -> DataFrame:
    """The merged span of every interval start: ``by``, ``start`` and ``span_start``.

    Intervals of one ``by`` group that share a position, directly or through
    others, form a span; intervals that merely adjoin do not.
    """
    longest = df.groupBy(*by, "start").agg(F.max("end").alias("_end"))
    reached = running_max(longest, "start", "_end", "_reach", by, bucket=bucket)
    opens = F.when(F.col("_reach").isNull() | (F.col("start") > F.col("_reach")), F.col("start"))
    spans = running_max(reached.withColumn("_opens", opens), "start", "_opens", "span_start", by, own=True, bucket=bucket)
    return spans.select(*by, "start", "span_start")
