"""Named inputs of the jobs and the read tables derived from them.

Every job takes a folder holding the input tables as Parquet files:
``seq_clusters``, ``run_samples``, ``fastq_lines``, ``output_files``,
``cell_whitelist``, ``genome_fasta`` and ``annotation_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picoseq.operators.barcodes import (
    CORRECTED,
    EXACT,
    barcode_mapping,
    require_rows,
    valid_whitelist,
)
from picoseq.operators.demux import UNDETERMINED, assign_samples, distinct_clusters
from picoseq.operators.reads import BC_OK, with_barcode, with_insert
from picoseq.functions.dna import MIN_INSERT
from picoseq.session import small_side
from picoseq.sources.tables import read_table


def clusters(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "seq_clusters")


def samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_samples")


def whitelist(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cell_whitelist")


def genome_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "genome_fasta")


def annotation_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "annotation_lines")


def fastq_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fastq_lines")


def output_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "output_files")


def assigned_reads(spark: SparkSession, folder: str, quals: bool = False) -> DataFrame:
    """Distinct reads of accepted runs with sample, barcode split and trimmed insert.

    Columns: run_id, read_id, lane, i1_seq, project_id, sample_id,
    index_mismatches, raw_cb, umi, bc_status, insert_len, insert
    (and insert_qual with ``quals``).
    """
    base = clusters(spark, folder).select(
        "run_id",
        "lane",
        "read_id",
        F.col("i1.seq").alias("i1_seq"),
        F.concat(F.col("r1.seq"), F.col("r2.seq")).alias("bc_read"),
        F.col("r3.seq").alias("r3_seq"),
        *([F.col("r3.qual").alias("r3_qual")] if quals else []),
    )
    cut = with_insert(with_barcode(base, F.col("bc_read")), "r3_seq", "r3_qual" if quals else None)
    cut = cut.drop("bc_read", "r3_seq", "r3_qual")
    return assign_samples(distinct_clusters(cut, cut.columns), samples(spark, folder))


def raw_barcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct 16-base raw cell barcodes of all clusters, from the barcode read alone."""
    bc = F.concat(F.col("r1.seq"), F.col("r2.seq"))
    return (
        clusters(spark, folder)
        .select(F.when(F.length(bc) == 24, bc.substr(1, 16)).alias("raw_cb"))
        .filter(F.col("raw_cb").isNotNull())
        .distinct()
    )


def cb_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Raw barcode -> (cb, status) for every raw barcode in the clusters, size-checked for broadcast."""
    whitelist = require_rows(whitelist_cbs(spark, folder), "cell-barcode whitelist")
    mapping = barcode_mapping(raw_barcodes(spark, folder), whitelist)
    return small_side(
        mapping.select(F.col("raw_cb").alias("_raw"), "cb", F.col("status").alias("cb_status"))
    )


def counted_molecule_reads(
    reads: DataFrame, mapping: DataFrame, min_len: int = MIN_INSERT
) -> DataFrame:
    """Reads that count towards molecules, reduced to (run, sample, cb, insert, umi) with read counts.

    A counted read is assigned to a sample, has a 24-base barcode read with a
    usable UMI, a whitelisted or singly corrected cell barcode, and an insert of
    at least ``min_len`` bases. Reads are pre-aggregated per raw barcode before
    the barcode mapping (from ``cb_mapping``) is joined, so the join sees one
    row per molecule and raw barcode rather than one per read, and a hot cell
    is already collapsed map-side. ``rep_read`` is the smallest read id of the
    molecule, its representative read.
    """
    eligible = reads.filter(
        (F.col("sample_id") != UNDETERMINED)
        & (F.col("bc_status") == BC_OK)
        & (F.col("insert_len") >= min_len)
    )
    per_raw = eligible.groupBy("run_id", "sample_id", "raw_cb", "insert", "umi").agg(
        F.count(F.lit(1)).alias("reads"), F.min("read_id").alias("rep")
    )
    accepted = mapping.filter(F.col("cb_status").isin(EXACT, CORRECTED))
    mapped = per_raw.join(accepted, F.col("raw_cb") == F.col("_raw"), "inner")
    return mapped.groupBy("run_id", "sample_id", "cb", "insert", "umi").agg(
        F.sum("reads").alias("reads"), F.min("rep").alias("rep_read")
    )


def barcode_outcomes(reads: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per read: the barcode outcome, first that applies.

    'wrong_length', 'bad_umi', then the whitelist outcome of the raw barcode
    ('exact', 'corrected', 'ambiguous', 'no_match'); ``cb`` is the accepted
    barcode or null.
    """
    joined = reads.join(mapping, F.col("raw_cb") == F.col("_raw"), "left")
    ok = F.col("bc_status") == BC_OK
    return joined.withColumns(
        {
            "status": F.when(ok, F.col("cb_status")).otherwise(F.col("bc_status")),
            "cb": F.when(ok, F.col("cb")),
        }
    ).drop("_raw", "cb_status")


def whitelist_cbs(spark: SparkSession, folder: str) -> DataFrame:
    return valid_whitelist(whitelist(spark, folder))
