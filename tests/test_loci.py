"""Merged loci, ends of isomiRs and published files, on rows made up for the tests."""

import gzip
import random

from pyspark.sql import functions as F

from picoseq.operators import genes as gn
from picoseq.operators.intervals import merged_spans
from picoseq.plans import annotation


def test_spans_join_intervals_that_share_a_base(spark):
    rng = random.Random(5)
    rows = [(c, s, a, a + rng.randrange(1, 40)) for c in "xy" for s in "+-" for a in rng.sample(range(3000), 60)]
    rows += [("z", "+", 1, 10), ("z", "+", 11, 20), ("z", "+", 20, 300), ("z", "+", 150, 160), ("z", "+", 299, 310), ("z", "+", 1, 4)]
    df = spark.createDataFrame(rows, "chrom string, strand string, start int, end int")
    got = {(r.chrom, r.strand, r.start): r.span_start for r in merged_spans(df, ["chrom", "strand"], bucket=64).collect()}
    expected, last = {}, None
    for c, s, a, b in sorted(rows):
        if last and last[:2] == (c, s) and a <= last[3]:
            last = (c, s, last[2], max(b, last[3]))
        else:
            last = (c, s, a, b)
        expected[c, s, a] = last[2]
    assert got == expected
    assert got["z", "+", 11] == 11 and got["z", "+", 299] == 11


def test_offsets_run_towards_the_three_prime_end(spark):
    placed = spark.createDataFrame(
        [("a", "c", 101, 121, "+"), ("b", "c", 501, 521, "-"), ("b", "c", 101, 123, "+"), ("out", "c", 96, 120, "+")],
        "insert string, chrom string, start int, end int, strand string",
    )
    # Annotated 100-120 and 500-520, widened by three.
    padded = spark.createDataFrame(
        [("m", "m", "c", 97, 123, "+"), ("m", "m", "c", 497, 523, "-")],
        "gene_id string, gene_name string, chrom string, start int, end int, strand string",
    )
    got = {r.insert: (r.offset5, r.offset3) for r in gn.end_offsets(placed, padded, 3).collect()}
    assert got == {"a": (1, 1), "b": (-1, -1)}


def test_gene_loci_are_the_genes_of_the_merged_catalogue(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = f"{data_root}/{name}"
        where = ["gene_id", "chrom", "start", "end", "strand"]
        merged = gn.gene_rows(annotation.merged_catalogue(spark, folder)).filter(F.col("gene_id").isNotNull())
        loci = annotation.gene_loci(spark, folder).select(where)
        assert loci.count() == loci.distinct().count() > 0
        assert set(loci.collect()) == set(merged.select(where).distinct().collect())
