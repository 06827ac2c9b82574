"""Quality-control reports: per-sample report files, their collection, and the FASTQ export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picoseq.operators import demux as dx
from picoseq.plans import inputs
from picoseq.sinks.files import fastq_records_by_sample, write_fastq_by_sample

# The four per-sample report kinds, by file-name suffix.
REPORT_SUFFIXES = {
    "_Summary.csv": "summary",
    "_UMIperCellSorted.txt": "umi_per_cell",
    "_Barcodes.stats": "barcodes",
    "_Features.stats": "features",
}


SUMMARY_FIGURES = [
    "reads", "valid_barcode_share", "counted_reads", "molecules", "saturation",
    "cells", "median_umis", "median_features",
]


def _kind_and_sample(name: F.Column) -> tuple[F.Column, F.Column]:
    kind = F.lit(None).cast("string")
    sample = F.lit(None).cast("string")
    for suffix, k in reversed(list(REPORT_SUFFIXES.items())):
        hit = name.endswith(suffix)
        kind = F.when(hit, F.lit(k)).otherwise(kind)
        sample = F.when(hit, F.expr(f"substr(_name, 1, length(_name) - {len(suffix)})")).otherwise(sample)
    return kind, sample


def gather_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Contents of all per-sample reports as one long table.

    A file is a report when its name ends in one of the four suffixes; the
    sample is the name without the suffix, and the run is the folder that holds
    it. Summaries and statistics give a name and a value per line, the sorted
    UMI counts a value alone (``line_no`` is the cell's rank). Values stay text,
    as some are no numbers. Empty lines are left out.
    """
    lines = spark.read.parquet(f"{folder}/report_lines.parquet")
    named = lines.withColumn("_name", F.element_at(F.split("path", "/"), -1))
    kind, sample = _kind_and_sample(F.col("_name"))
    text = F.regexp_replace("text", r"^\s+|\s+$", "")
    # The last comma or stretch of blanks stands before the value.
    name = F.regexp_extract(text, r"^(.*\S)\s*[,\s]\s*\S+$", 1)
    return named.select(
        F.element_at(F.split("path", "/"), -2).alias("run_id"),
        sample.alias("sample_id"),
        kind.alias("kind"),
        "line_no",
        F.when(name != "", name).alias("name"),
        F.regexp_extract(text, r"([^,\s]+)$", 1).alias("value"),
    ).filter(F.col("kind").isNotNull() & (F.col("value") != ""))


def _kind_dir(suffix: str) -> str:
    return suffix.strip("_").replace(".", "_")


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """Reports written by :func:`write_reports` under ``root`` as one long table.

    Columns: run_id, sample_id, kind, text. The run and the report file name
    come from the partition folders; the sample is the file name without its
    suffix.
    """
    parts = []
    for suffix, kind in REPORT_SUFFIXES.items():
        path = f"{root.rstrip('/')}/{_kind_dir(suffix)}"
        df = spark.read.option("basePath", path).text(path)
        parts.append(
            df.select(
                F.col("run_id").cast("string").alias("run_id"),
                F.expr(f"substr(file, 1, length(file) - {len(suffix)})").alias("sample_id"),
                F.lit(kind).alias("kind"),
                F.col("value").alias("text"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_reports(spark: SparkSession, folder: str, out: str) -> None:
    """Write the four report kinds per sample under ``<out>/<kind>/run_id=<run>/file=<sample><suffix>/``.

    Each report is rendered by Spark into text lines and written with
    ``partitionBy`` on run and file name, one folder per report file, its
    lines in order across the part files.
    """
    from picoseq.plans import counts, genes

    parts = {
        # A line for each figure; a missing one keeps its name and has no value.
        "_Summary.csv": counts.run_summary(spark, folder).select(
            "run_id", "sample_id",
            F.posexplode(F.array(*[
                F.concat(F.lit(f"{c},"), F.coalesce(F.col(c).cast("string"), F.lit("")))
                for c in SUMMARY_FIGURES
            ])).alias("_o", "value"),
        ),
        "_UMIperCellSorted.txt": counts.barcode_rank(spark, folder).select(
            "run_id", "sample_id", F.col("rank").alias("_o"), F.concat_ws("\t", "rank", "cb", "umis").alias("value")
        ),
        "_Barcodes.stats": counts.barcode_status_stats(spark, folder).select(
            "run_id", "sample_id", F.concat_ws("\t", "status", "reads").alias("value")
        ),
        "_Features.stats": genes.feature_status_stats(spark, folder).select(
            "run_id", "sample_id", F.concat_ws("\t", "status", "reads").alias("value")
        ),
    }
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for suffix, df in parts.items():
        if "_o" not in df.columns:
            df = df.withColumn("_o", F.col("value"))
        keys = ["run_id", "file", "_o"]
        (
            df.withColumn("file", F.concat("sample_id", F.lit(suffix)))
            .repartitionByRange(n, *keys)
            .sortWithinPartitions(*keys)
            .select("run_id", "file", "value")
            .write.mode("overwrite")
            .partitionBy("run_id", "file")
            .text(f"{out.rstrip('/')}/{_kind_dir(suffix)}")
        )


def write_fastq_by_sample_records(spark: SparkSession, folder: str) -> DataFrame:
    """FASTQ record text of every demultiplexed cluster, keyed by run, project, sample and mate."""
    assigned = dx.demultiplex(
        inputs.clusters(spark, folder), inputs.samples(spark, folder), extra=["r1", "r2", "r3", "i1"]
    )
    return fastq_records_by_sample(assigned).select(
        "run_id", "project_id", "sample_id", "mate", "read_id", "text"
    )


def export_fastq(spark: SparkSession, folder: str, out: str, index_read: bool = False) -> None:
    """Write gzipped FASTQ per run, project, sample and mate under ``out``."""
    assigned = dx.demultiplex(
        inputs.clusters(spark, folder), inputs.samples(spark, folder), extra=["r1", "r2", "r3", "i1"]
    )
    write_fastq_by_sample(assigned, out, index_read)
