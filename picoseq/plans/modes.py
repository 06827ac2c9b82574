"""The three run modes: demultiplex only, count from FASTQ, or both in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picoseq.plans import counts, demux, genes, reports
from picoseq.plans.annotation import write_annotation

MODES = ("demux", "fastq", "complete")


def complete_mode_run(spark: SparkSession, folder: str, method: str = "Uniform") -> DataFrame:
    """Demultiplex every accepted run, quantify every sample, and sum it up: a row per sample.

    Beside the figures of the run summary a row has the clusters assigned to
    the sample with their share of the run, and from the gene counts the number
    of genes seen, of single-gene molecules and of molecules shared among genes
    by ``method``. A sample without counted molecules has zeros.
    """
    counted = genes.shared_counts(spark, folder, method)
    per_sample = counted.groupBy("run_id", "sample_id").agg(
        F.count_distinct("gene_id").alias("genes"),
        F.sum("unique").alias("single_gene_molecules"),
        F.sum("shared").alias("shared_molecules"),
    )
    assigned = demux.demultiplex_stats(spark, folder).select("run_id", "sample_id", "clusters", "share")
    quality = counts.run_summary(spark, folder)
    return (
        assigned.join(quality, ["run_id", "sample_id"])
        .join(per_sample, ["run_id", "sample_id"], "left")
        .fillna(0, ["genes", "single_gene_molecules", "shared_molecules"])
    )


def run(spark: SparkSession, folder: str, out: str, mode: str = "complete", fastq: bool = False) -> dict:
    """Run a whole mode over the tables in ``folder`` and write every output under ``out``.

    'demux': sheet checks, sample sheets, assignment, statistics (and FASTQ
    when ``fastq``). 'fastq': counting from demultiplexed FASTQ files without a
    sample table. 'complete': both, plus the annotation, sequence and gene
    count matrices and the per-sample reports.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    out = out.rstrip("/")
    paths: dict = {}
    if mode in ("demux", "complete"):
        paths["demux"] = demux.write_demultiplexing(spark, folder, f"{out}/demux", fastq=fastq)
    if mode == "fastq":
        from picoseq.plans.fastq import fastq_mode_count_matrix

        fastq_mode_count_matrix(spark, folder).write.mode("overwrite").partitionBy(
            "run_id", "sample_id"
        ).parquet(f"{out}/gene_counts")
        paths["gene_counts"] = f"{out}/gene_counts"
    if mode == "complete":
        paths["annotation"] = write_annotation(spark, folder, f"{out}/annotation")
        counts.write_sequence_counts(spark, folder, f"{out}/sequence_counts")
        counts.write_sparse_matrices(spark, folder, f"{out}/sequence_matrix")
        genes.multi_gene_uniform(spark, folder).write.mode("overwrite").partitionBy(
            "run_id", "sample_id"
        ).parquet(f"{out}/gene_counts")
        reports.write_reports(spark, folder, f"{out}/reports")
        paths.update(
            {
                "sequence_counts": f"{out}/sequence_counts",
                "sequence_matrix": f"{out}/sequence_matrix",
                "gene_counts": f"{out}/gene_counts",
                "reports": f"{out}/reports",
            }
        )
    return paths
