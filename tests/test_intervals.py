"""Binned interval joins against an all-pairs model, including the two-hop removal."""

import random

import pytest

from picoseq.operators import intervals


def _rows(seed, n, span=5000, prefix=""):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        s = rnd.randint(-5, span)
        e = s + rnd.choice([0, 1, 3, 30, 300, 2500])
        out.append((i, rnd.choice(["c1", "c2"]), s, e, rnd.choice(["+", "-", ".", None])))
    return out


def _overlaps(a, b):
    compat = a[4] in (None, ".") or b[4] in (None, ".") or a[4] == b[4]
    return a[1] == b[1] and a[2] <= b[3] and b[2] <= a[3] and compat


SCHEMA = "id long, chrom string, start long, end long, strand string"


@pytest.mark.parametrize("width", [7, 100, 50_000])
def test_pairs_once_whatever_the_bin_width(spark, width):
    a, b = _rows(1, 120), _rows(2, 60)
    pa = spark.createDataFrame(a, SCHEMA).selectExpr(*[f"{c} AS a_{c}" for c in ["id", "chrom", "start", "end", "strand"]])
    pb = spark.createDataFrame(b, SCHEMA).selectExpr(*[f"{c} AS b_{c}" for c in ["id", "chrom", "start", "end", "strand"]])
    got = sorted((r.a_id, r.b_id, r.shared) for r in intervals.overlap_join(pa, pb, width=width).collect())
    want = sorted(
        (x[0], y[0], min(x[3], y[3]) - max(x[2], y[2]) + 1) for x in a for y in b if _overlaps(x, y)
    )
    assert got == want


def test_semi_and_anti_partition_the_left_side(spark):
    a, b = _rows(3, 100), _rows(4, 40)
    da, db = spark.createDataFrame(a, SCHEMA), spark.createDataFrame(b, SCHEMA)
    hit = {r.id for r in intervals.overlapping(da, db, "id", width=64).collect()}
    miss = {r.id for r in intervals.non_overlapping(da, db, "id", width=64).collect()}
    assert hit == {x[0] for x in a if any(_overlaps(x, y) for y in b)}
    assert hit | miss == {x[0] for x in a} and not hit & miss


def test_two_hops_not_a_closure(spark):
    # Made-up intervals: 1 touches the rRNA row, 2 touches 1, 3 touches only 2.
    a = [(1, "c", 100, 200, "+"), (2, "c", 190, 300, "+"), (3, "c", 295, 400, "+"), (4, "c", 200, 200, "-")]
    b = [(9, "c", 150, 160, "+")]
    da, db = spark.createDataFrame(a, SCHEMA), spark.createDataFrame(b, SCHEMA)
    kept = sorted(r.id for r in intervals.remove_shadowed(da, db, "id").collect())
    assert kept == [3, 4]


def test_adjacent_intervals_do_not_overlap_and_one_base_does(spark):
    a = [(1, "c", 1, 10, "+"), (2, "c", 11, 20, "+")]
    b = [(7, "c", 10, 10, "+")]
    da, db = spark.createDataFrame(a, SCHEMA), spark.createDataFrame(b, SCHEMA)
    assert sorted(r.id for r in intervals.overlapping(da, db, "id").collect()) == [1]
