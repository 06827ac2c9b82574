"""Column expressions: trimming, Hamming distance, UMI checks, reverse complement."""

import pytest
from pyspark.sql import functions as F

from picoseq.functions.dna import clean_dna, hamming, revcomp, trimmed_insert_len, umi_is_bad
from tests.brute import insert_of, mismatches


@pytest.mark.parametrize(
    "read",
    [
        "GGGG" + "ACGTACGTACGTACGTAC" + "AA",          # trailing run of 2 stays
        "GGGG" + "ACGTACGTACGTACGTAC" + "AAA",         # run of 3 is cut
        "GGGG" + "ACGTACGTACGTACGTAC" + "A" * 7,       # run of 7 is cut
        "GGGG" + "ACGTACGTACGTACGTAC" + "A" * 8,       # run of 8 starts the adapter
        "GGGG" + "ACGT" + "A" * 8 + "CCGT" + "A" * 4,  # internal run of 8 cuts early
        "GGGG" + "ACGTACGTACGTAC" + "ANAAAAAAAA",      # N never matches A
        "GGGG" + "A" * 30,                             # empty insert
        "GGG",                                         # shorter than the prefix
        "GGGG" + "C" * 15 + "AAAAAAAATTTT",            # exactly 15 bases kept
        "GGGG" + "C" * 14 + "AAAAAAAA",                # 14 bases
    ],
)
def test_trimming_matches_model(spark, read):
    row = spark.createDataFrame([(read,)], "s string").select(trimmed_insert_len("s").alias("n")).first()
    assert row.n == len(insert_of(read))


def test_hamming_counts_n_and_excess(spark):
    pairs = [("ACGT", "ACGT"), ("ACGT", "ACGA"), ("ACGN", "ACGN"), ("ACG", "ACGTT"), ("", "A"), ("", "")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = df.select(hamming("a", "b").alias("d"), hamming(F.col("a"), F.col("b")).alias("d2")).collect()
    for (a, b), r in zip(pairs, got):
        assert r.d == mismatches(a, b) == r.d2
    plain = df.select(hamming("a", "b", n_mismatch=False).alias("d")).collect()
    assert plain[2].d == 0


def test_umi_checks_and_revcomp(spark):
    df = spark.createDataFrame(
        [("AAAAAAAA",), ("ACGTACGT",), ("ACGNACGT",), ("TTTTTTTT",)], "u string"
    ).select(umi_is_bad("u").alias("bad"), revcomp("u").alias("rc"))
    rows = df.collect()
    assert [r.bad for r in rows] == [True, False, True, True]
    assert rows[1].rc == "ACGTACGT"[::-1].translate(str.maketrans("ACGT", "TGCA"))


def test_clean_dna_trims_tabs_and_case(spark):
    df = spark.createDataFrame([(" acgt\t",), ("ACGT ",)], "x string")
    assert [r.c for r in df.select(clean_dna("x").alias("c")).collect()] == ["ACGT", "ACGT"]
