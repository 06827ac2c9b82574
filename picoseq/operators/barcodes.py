"""Cell-barcode whitelist cleaning and one-mismatch barcode correction.

Correction works on the distinct raw barcodes, never on reads: exact hits are
an equi-join with the whitelist, the misses go through the segment-keyed
Hamming join, and the resulting small mapping (raw barcode -> barcode,
status) is joined back to whatever read-level or molecule-level table needs
it. A hot barcode (one cell with a large share of the reads) therefore costs
one row in the mapping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from picoseq.functions.dna import CB_LEN, clean_dna, is_acgt
from picoseq.operators.matching import hamming_pairs
from picoseq.session import small_side

EXACT = "exact"
CORRECTED = "corrected"
AMBIGUOUS = "ambiguous"
NO_MATCH = "no_match"


def clean_whitelist(whitelist: DataFrame, col: str = "cb") -> DataFrame:
    """Distinct trimmed, upper-cased barcodes with a validity flag (16 of ACGT)."""
    return (
        whitelist.select(clean_dna(col).alias("cb"))
        .filter(F.col("cb").isNotNull() & (F.col("cb") != ""))
        .distinct()
        .withColumn("valid", is_acgt("cb", CB_LEN))
    )


def valid_whitelist(whitelist: DataFrame, col: str = "cb") -> DataFrame:
    """Distinct usable barcodes: trimmed, upper-cased, exactly 16 of A/C/G/T."""
    return clean_whitelist(whitelist, col).filter("valid").select("cb")


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Raise when ``df`` is empty (e.g. an empty whitelist); return it otherwise."""
    if df.isEmpty():
        raise ValueError(f"{what} is empty")
    return df


def barcode_mapping(raw: DataFrame, whitelist_cbs: DataFrame) -> DataFrame:
    """Map distinct raw barcodes to (cb, status).

    'exact' when on the whitelist; otherwise 'corrected' with the single entry
    at one substitution (N mismatches everything), 'ambiguous' when two or
    more entries are that close, 'no_match' when none is.
    """
    raw = raw.select("raw_cb").filter(F.col("raw_cb").isNotNull()).distinct()
    wl = whitelist_cbs.select(F.col("cb").alias("wl_cb"))
    exact = raw.join(wl, raw["raw_cb"] == wl["wl_cb"], "left_semi")
    misses = raw.join(wl, raw["raw_cb"] == wl["wl_cb"], "left_anti")
    cand = hamming_pairs(misses, wl, "raw_cb", "wl_cb", d=1).filter(F.col("distance") == 1)
    per_miss = cand.groupBy("raw_cb").agg(
        F.count(F.lit(1)).alias("n"), F.min("wl_cb").alias("only")
    )
    miss_status = (
        misses.join(per_miss, "raw_cb", "left")
        .select(
            "raw_cb",
            F.when(F.col("n") == 1, F.col("only")).alias("cb"),
            F.when(F.col("n") == 1, F.lit(CORRECTED))
            .when(F.col("n") > 1, F.lit(AMBIGUOUS))
            .otherwise(F.lit(NO_MATCH))
            .alias("status"),
        )
    )
    return exact.select("raw_cb", F.col("raw_cb").alias("cb"), F.lit(EXACT).alias("status")).unionByName(
        miss_status
    )


def correct_barcodes(df: DataFrame, whitelist_cbs: DataFrame) -> DataFrame:
    """Add ``cb`` and ``cb_status`` to rows carrying ``raw_cb``.

    Rows with a null ``raw_cb`` keep a null cb and status. The mapping is
    built from the distinct raw barcodes of ``df`` and joined back with a
    size-checked broadcast.
    """
    mapping = barcode_mapping(df.select("raw_cb"), whitelist_cbs).select(
        F.col("raw_cb").alias("_raw"), F.col("cb"), F.col("status").alias("cb_status")
    )
    mapping = small_side(mapping)
    return df.join(mapping, df["raw_cb"] == mapping["_raw"], "left").drop("_raw")


def barcode_neighbours(whitelist_cbs: DataFrame, max_distance: int = 2) -> DataFrame:
    """Unordered pairs of whitelist barcodes within ``max_distance`` substitutions."""
    a = whitelist_cbs.select(F.col("cb").alias("cb_a"))
    b = whitelist_cbs.select(F.col("cb").alias("cb_b"))
    pairs = hamming_pairs(a, b, "cb_a", "cb_b", d=max_distance, n_mismatch=False)
    return pairs.filter(
        (F.col("cb_a") < F.col("cb_b")) & (F.col("distance") >= 1)
    ).select("cb_a", "cb_b", F.col("distance").cast("int"))
