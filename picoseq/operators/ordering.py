"""Order-dependent operators without an unpartitioned window.

Spark has no row order, so order-dependent steps take an explicit order key.
Global numbering uses a range-partitioned sort plus per-partition offsets
(one small row per partition); fill-down works inside buckets of the order
key and carries the last value across buckets through a small summary table.
No step sends a whole table, or a whole group, to one task.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from picoseq.session import cut_lineage

# Rows per bucket for bucketed scans (fill-down).
BUCKET = 1 << 16


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def with_row_id(
    df: DataFrame,
    order: list[str],
    by: list[str] | None = None,
    name: str = "row_no",
    total: str | None = None,
) -> DataFrame:
    """Add a 1-based position in ``order`` (within each ``by`` group when given).

    The table is range-partitioned and sorted by ``by + order``; each row's
    position inside its partition comes from ``monotonically_increasing_id``
    taken right after the sort. What a partition adds to the positions of a group comes
    from a summary with one row per partition and group, so a large group stays spread
    over its partitions. Ties in ``order`` are numbered in an arbitrary but gap-free way.
    ``total`` names a column for the number of rows in the group. Nulls in ``by`` are a
    group of their own.
    """
    by = list(by or [])
    keys = by + list(order)
    n = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ranged = df.repartitionByRange(int(n), *_cols(keys)).sortWithinPartitions(*_cols(keys))
    mid = F.monotonically_increasing_id()
    # The ids depend on the row order a shuffle delivers, so the tagged rows are
    # written to the checkpoint folder once and both uses below read that copy.
    tagged = cut_lineage(
        ranged.withColumn("_mid", mid).withColumns(
            {"_pid": F.shiftright(F.col("_mid"), 33), "_pos": F.col("_mid").bitwiseAND((1 << 33) - 1)}
        )
    )
    runs = tagged.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    group = Window.partitionBy(*by)
    earlier = group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(
        F.col("_pid").alias("_in"),
        *[F.col(c).alias(f"_by{i}") for i, c in enumerate(by)],
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_off"),
        F.sum("_n").over(group).alias("_total"),
    )
    same = F.col("_pid") == F.col("_in")
    for i, c in enumerate(by):
        same = same & F.col(c).eqNullSafe(F.col(f"_by{i}"))
    # Without groups there is one row for each partition.
    numbered = tagged.join(offsets if by else F.broadcast(offsets), same).withColumn(
        name, F.col("_pos") + F.col("_off") + 1
    )
    if total:
        numbered = numbered.withColumn(total, F.col("_total"))
    return numbered.drop("_mid", "_pid", "_pos", "_in", "_off", "_total", *(f"_by{i}" for i in range(len(by))))


def fill_down(
    df: DataFrame, order: str, cols: list[str], by: list[str] | None = None, bucket: int = BUCKET
) -> DataFrame:
    """Replace nulls in ``cols`` by the last earlier non-null value in ``order``.

    ``order`` must be a numeric key, unique within ``by``. Rows are filled
    inside buckets of ``order``; the value to carry into each bucket comes from
    a summary with one row per bucket, so no task holds more than a bucket.
    """
    by = list(by or [])
    b = F.floor(F.col(order) / F.lit(bucket)).cast("long")
    work = df.withColumn("_b", b)
    w_in = Window.partitionBy(*by, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    for c in cols:
        work = work.withColumn(f"_in_{c}", F.last(c, ignorenulls=True).over(w_in))
    # Read twice (bucket summary and final join): written once.
    work = cut_lineage(work)
    summary = work.groupBy(*by, "_b").agg(
        *[
            F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_last_{c}")
            for c in cols
        ]
    )
    w_carry = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *by,
        "_b",
        *[F.last(f"_last_{c}", ignorenulls=True).over(w_carry).alias(f"_carry_{c}") for c in cols],
    )
    out = work.join(carry, by + ["_b"], "left")
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(f"_in_{c}"), F.col(f"_carry_{c}")))
    return out.drop("_b", *[f"_in_{c}" for c in cols], *[f"_carry_{c}" for c in cols])


def make_unique(
    df: DataFrame,
    col: str,
    sep: str,
    order: str,
    by: list[str] | None = None,
    out: str | None = None,
) -> DataFrame:
    """Make the values of ``col`` unique in ``order``, like R's ``make.unique``.

    The first occurrence keeps its value. The k-th later occurrence of a value
    takes ``value + sep + j`` for the k-th smallest j >= 1 whose result is not
    an original value. Generated names of different values cannot collide, so
    only the originals need to be skipped. Null values stay null.
    """
    by = list(by or [])
    out = out or col
    # The input is read several times below. Written once, it keeps the plan of
    # chained calls as small as that of one.
    df = cut_lineage(df)
    w = Window.partitionBy(*by, col).orderBy(order)
    occ = df.withColumn("_occ", F.row_number().over(w))
    originals = df.select(*by, F.col(col).alias("_orig")).filter(F.col("_orig").isNotNull()).distinct()
    dups = occ.filter((F.col("_occ") > 1) & F.col(col).isNotNull())
    need = dups.groupBy(*by, col).agg(F.max("_occ").alias("_need"))
    # Originals of the form value + sep + integer could block that many suffixes.
    pat = "^(.*)" + re.escape(sep) + "([0-9]+)$"
    blockers = (
        originals.filter(F.col("_orig").rlike(pat))
        .select(*by, F.regexp_extract("_orig", pat, 1).alias(col))
        .groupBy(*by, col)
        .agg(F.count(F.lit(1)).alias("_blocked"))
    )
    cand = (
        need.join(blockers, by + [col], "left")
        .withColumn("_j", F.explode(F.sequence(F.lit(1), F.col("_need") - 1 + F.coalesce(F.col("_blocked"), F.lit(0)))))
        .withColumn("_name", F.concat(F.col(col), F.lit(sep), F.col("_j").cast("string")))
    )
    free = cand.join(originals.withColumnRenamed("_orig", "_name"), by + ["_name"], "left_anti")
    ranked = free.withColumn(
        "_occ", F.row_number().over(Window.partitionBy(*by, col).orderBy("_j")) + 1
    ).select(*by, col, "_occ", "_name")
    res = occ.join(ranked, by + [col, "_occ"], "left")
    return res.withColumn(out, F.coalesce(F.col("_name"), F.col(col))).drop("_occ", "_name")


def natural_chrom_rank(chrom: str = "chrom") -> Column:
    """Sort rank of chromosome names: chr1, chr2, ... by number, then chrX, chrY, chrM, then the rest.

    Names outside the numbered set share the last rank and are ordered by
    name among themselves.
    """
    c = F.col(chrom)
    num = F.regexp_extract(c, r"^chr([0-9]+)$", 1)
    return (
        F.when(num != "", num.cast("long"))
        .when(c == "chrX", F.lit(1_000_000_001))
        .when(c == "chrY", F.lit(1_000_000_002))
        .when(c == "chrM", F.lit(1_000_000_003))
        .otherwise(F.lit(2_000_000_000))
    )


def strand_rank(strand: str = "strand") -> Column:
    s = F.col(strand)
    return F.when(s == "+", 0).when(s == "-", 1).otherwise(2)


def genomic_order(chrom: str = "chrom", strand: str = "strand") -> list[Column]:
    """Sort keys of the merged catalogue: natural chromosome, strand, start, end."""
    return [natural_chrom_rank(chrom), F.col(chrom), strand_rank(strand), F.col("start"), F.col("end")]


def _running(
    df: DataFrame, order: str, col: str, fold: Callable[[str], Column], by: list[str], bucket: int, last: int = -1
) -> DataFrame:
    """Add ``_in`` and ``_carry``: ``fold`` of ``col`` over the earlier rows inside and before each row's bucket.

    ``order`` is a numeric key unique within ``by``. What a bucket starts from
    comes from a summary with one row per bucket, so no task sees more than a
    bucket. With ``last`` 0 the row itself belongs to ``_in``.
    """
    w_in = Window.partitionBy(*by, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, last)
    work = df.withColumn("_b", F.floor(F.col(order) / F.lit(bucket)).cast("long")).withColumn("_in", fold(col).over(w_in))
    # Read twice (bucket totals and final join): written once.
    work = cut_lineage(work)
    totals = work.groupBy(*by, "_b").agg(fold(col).alias("_t"))
    w_carry = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*by, "_b", fold("_t").over(w_carry).alias("_carry"))
    return work.join(carry, by + ["_b"], "left").drop("_b")


def running_sum(
    df: DataFrame, order: str, col: str, out: str, by: list[str] | None = None, bucket: int = BUCKET
) -> DataFrame:
    """Add ``out``: the sum of ``col`` over rows strictly before each row in ``order``."""
    done = _running(df, order, col, F.sum, list(by or []), bucket)
    total = F.coalesce("_in", F.lit(0)) + F.coalesce("_carry", F.lit(0))
    return done.withColumn(out, total.cast("long")).drop("_in", "_carry")


def running_max(
    df: DataFrame,
    order: str,
    col: str,
    out: str,
    by: list[str] | None = None,
    own: bool = False,
    bucket: int = BUCKET,
) -> DataFrame:
    """Add ``out``: the greatest ``col`` of the rows before each row in ``order``, and of the row itself with ``own``."""
    done = _running(df, order, col, F.max, list(by or []), bucket, last=0 if own else -1)
    return done.withColumn(out, F.greatest("_in", "_carry")).drop("_in", "_carry")
