"""Order-dependent operators: row ids, fill-down, unique names, natural chromosome order."""

import random

from pyspark.sql import functions as F

from picoseq.operators.ordering import (
    fill_down,
    genomic_order,
    make_unique,
    running_sum,
    with_row_id,
)


def r_make_unique(names, sep):
    """R's make.unique: later duplicates take the next free numbered suffix."""
    seen = set(names)
    counts = {}
    out = []
    first = set()
    for n in names:
        if n not in first:
            first.add(n)
            out.append(n)
            continue
        k = counts.get(n, 0)
        while True:
            k += 1
            cand = f"{n}{sep}{k}"
            if cand not in seen:
                break
        counts[n] = k
        seen.add(cand)
        out.append(cand)
    return out


def test_make_unique_skips_existing_names(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a.1")], "o long, n string")
    got = [r.u for r in make_unique(df, "n", ".", "o", out="u").orderBy("o").collect()]
    assert got == ["a", "a.2", "a.1"]


def test_make_unique_matches_model_across_partitions(spark):
    rnd = random.Random(5)
    pool = ["x", "y", "x-1", "x-2", "y-1", "z"]
    names = [rnd.choice(pool) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(names)), "o long, n string").repartition(7)
    got = [r.u for r in make_unique(df, "n", "-", "o", out="u").orderBy("o").collect()]
    assert got == r_make_unique(names, "-")
    assert len(set(got)) == len(got)


def test_fill_down_across_buckets(spark):
    vals = [None, None, "a", None, None, None, "b", None, None, None, None, None, "c", None]
    df = spark.createDataFrame(list(enumerate(vals)), "o long, v string").repartition(3)
    got = [r.v for r in fill_down(df, "o", ["v"], bucket=3).orderBy("o").collect()]
    want, last = [], None
    for v in vals:
        last = v if v is not None else last
        want.append(last)
    assert got == want


def test_fill_down_by_group(spark):
    rows = [("g1", 1, "a"), ("g1", 2, None), ("g2", 1, None), ("g2", 2, "b"), ("g2", 3, None)]
    df = spark.createDataFrame(rows, "g string, o long, v string")
    got = {(r.g, r.o): r.v for r in fill_down(df, "o", ["v"], by=["g"], bucket=1).collect()}
    assert got == {("g1", 1): "a", ("g1", 2): "a", ("g2", 1): None, ("g2", 2): "b", ("g2", 3): "b"}


def test_row_ids_are_positions(spark):
    rnd = random.Random(1)
    keys = rnd.sample(range(10_000), 500)
    df = spark.createDataFrame([(k, k % 3) for k in keys], "k long, g long").repartition(5)
    got = {r.k: r.row_no for r in with_row_id(df, ["k"]).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}
    per = {(r.g, r.k): r.row_no for r in with_row_id(df, ["k"], by=["g"]).collect()}
    for g in range(3):
        ks = sorted(k for k in keys if k % 3 == g)
        assert [per[(g, k)] for k in ks] == list(range(1, len(ks) + 1))


def test_running_sum_excludes_current_row(spark):
    df = spark.createDataFrame([(i, i * 2) for i in range(1, 30)], "o long, x long").repartition(4)
    got = {r.o: r.before for r in running_sum(df, "o", "x", "before", bucket=4).collect()}
    assert got == {i: sum(j * 2 for j in range(1, i)) for i in range(1, 30)}


def test_natural_chromosome_order(spark):
    chroms = ["chr10", "chrX", "chr2", "chrM", "chrY", "chr1", "chrUn_1", "chr3_alt", "chr1"]
    strands = ["+", "+", "-", "+", "+", "-", "+", "+", "+"]
    df = spark.createDataFrame(
        [(c, s, 5, 9, i) for i, (c, s) in enumerate(zip(chroms, strands))],
        "chrom string, strand string, start long, end long, i long",
    )
    got = [(r.chrom, r.strand) for r in df.orderBy(*genomic_order(), F.col("i")).collect()]
    assert got == [
        ("chr1", "+"), ("chr1", "-"), ("chr2", "-"), ("chr10", "+"), ("chrX", "+"), ("chrY", "+"),
        ("chrM", "+"), ("chr3_alt", "+"), ("chrUn_1", "+"),
    ]
