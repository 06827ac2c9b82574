"""FASTQ-mode jobs: pair mate files into reads, list delivered files, count from FASTQ."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picoseq.operators import barcodes as bc
from picoseq.operators import genes as gn
from picoseq.operators.reads import with_barcode, with_insert
from picoseq.plans import inputs
from picoseq.plans.genes import catalogue_genes, placements_of
from picoseq.session import cut_lineage, ensure_checkpoint_dir
from picoseq.sources import fastq as fq


def paired_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Mate-paired reads of the FASTQ files: run, project, sample, read id and the three mates."""
    return fq.pair_mates(fq.fastq_records(inputs.fastq_lines(spark, folder)))


def pair_fastq_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per read present in all three mates of its sample's files."""
    return paired_reads(spark, folder).drop("run_id")


def write_paired_reads(spark: SparkSession, folder: str, out: str) -> None:
    """Write the paired reads as a table, a folder for each run."""
    paired_reads(spark, folder).write.mode("overwrite").partitionBy("run_id").parquet(out)


PAIR_FASTQ_RECORDS_SQL = r"""
WITH l AS (
    SELECT path, (line_no - 1) // 4 AS rec, (line_no - 1) % 4 AS pos, text FROM fastq_lines
),
r AS (
    SELECT path, rec, count(*) AS n,
           max(CASE WHEN pos = 0 THEN text END) AS h, max(CASE WHEN pos = 1 THEN text END) AS seq,
           max(CASE WHEN pos = 3 THEN text END) AS qual
    FROM l GROUP BY path, rec
),
ok AS (
    SELECT regexp_replace(path, '_R[123]_001\.fastq(\.gz)?$', '') AS fs,
           regexp_extract(path, '_(R[123])_001\.fastq(\.gz)?$', 1) AS mate,
           regexp_extract(h, '^@?([^ ]*)', 1) AS read_id, seq, qual, path
    FROM r
    WHERE n = 4
)
SELECT CASE WHEN len(string_split(a.path, '/')) >= 4 THEN string_split(a.path, '/')[-2] ELSE 'Undetermined' END AS project_id,
       regexp_extract(string_split(a.path, '/')[-1], '^(.*)_S[0-9]+_', 1) AS sample_id,
       a.read_id, a.seq AS r1_seq, a.qual AS r1_qual, b.seq AS r2_seq, b.qual AS r2_qual,
       c.seq AS r3_seq, c.qual AS r3_qual
FROM ok a JOIN ok b ON a.fs = b.fs AND a.read_id = b.read_id AND b.mate = 'R2'
JOIN ok c ON a.fs = c.fs AND a.read_id = c.read_id AND c.mate = 'R3'
WHERE a.mate = 'R1'
"""


def fastq_record_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per FASTQ file: complete, truncated and out-of-step records."""
    return fq.record_report(fq.fastq_records(inputs.fastq_lines(spark, folder)))


def fastq_file_manifest(spark: SparkSession, folder: str, manifest: str | None = None) -> DataFrame:
    """Merge the listed R1-R3 FASTQ files into the stored manifest: the latest delivery of each path.

    ``manifest`` is the folder of the table; without one, a new table is started.
    """
    manifest = manifest or f"{ensure_checkpoint_dir(spark)}/fastq-manifest-{uuid.uuid4().hex}"
    return fq.update_manifest(inputs.output_files(spark, folder), manifest)


FASTQ_FILE_MANIFEST_SQL = r"""
WITH f AS (
    SELECT path, arg_max(bytes, modified_at) AS bytes, max(modified_at) AS modified_at
    FROM output_files WHERE regexp_matches(path, '_R[123]_001\.fastq\.gz$') GROUP BY path
),
p AS (SELECT *, string_split(regexp_replace(path, '^(.*?)demux/', 'demux/'), '/') AS seg FROM f)
SELECT seg[2] AS run_id,
       CASE WHEN len(seg) >= 4 THEN seg[-2] ELSE 'Undetermined' END AS project_id,
       path, regexp_extract(path, '_(R[123])_001\.fastq\.gz$', 1) AS mate, bytes, modified_at
FROM p
"""


def fastq_mode_count_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Gene count matrix per sample and cell started from demultiplexed FASTQ files.

    No sample table is needed: the sample is the file's sample name. Barcode
    read = R1 + R2, cDNA = R3; then the same trimming, barcode correction,
    alignment and single-gene molecule counting as the cluster-based job.
    Undetermined files are left out.
    """
    pairs = paired_reads(spark, folder).filter(F.col("project_id") != "Undetermined")
    reads = with_insert(with_barcode(pairs, F.concat("r1_seq", "r2_seq")), "r3_seq")
    reads = reads.select("run_id", "sample_id", "read_id", "raw_cb", "umi", "bc_status", "insert", "insert_len")
    raw = reads.select("raw_cb").filter(F.col("raw_cb").isNotNull()).distinct()
    mapping = bc.barcode_mapping(raw, inputs.whitelist_cbs(spark, folder)).select(
        F.col("raw_cb").alias("_raw"), "cb", F.col("status").alias("cb_status")
    )
    mol = cut_lineage(inputs.counted_molecule_reads(reads, mapping))
    sets = gn.insert_genes(placements_of(spark, folder, mol), catalogue_genes(spark, folder))
    mg = gn.gene_molecules(mol, sets)
    return gn.single_gene_counts(mg).select("run_id", "sample_id", "cb", "gene_id", "umis", "reads")
