"""Scans of raw input files: sample tables, FASTQ listings, barcode whitelists, FASTA genomes.

Each scan returns the same layout as the corresponding input table, so every
job can start from files or from tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picoseq.sources.fastq import FASTQ_FILE, mate_of, project_of, run_of

SAMPLE_COLUMNS = ["project_id", "sample_id", "index_seq"]


def read_samples(spark: SparkSession, paths: list[str] | str, fmt: str = "csv") -> DataFrame:
    """Sample tables of many runs (CSV with a header, or Parquet) -> run_samples layout.

    Every column is read as a string and selected by name; other columns are
    ignored. The run is the name of the folder holding each file unless the
    table has a ``run_id`` column; ``row_no`` is the row's 1-based position in
    its file.
    """
    from picoseq.operators.ordering import with_row_id

    reader = spark.read
    if fmt == "csv":
        df = reader.option("header", True).option("inferSchema", False).csv(paths)
    else:
        df = reader.format(fmt).load(paths)
    file_path = F.col("_metadata.file_path")
    run = F.col("run_id") if "run_id" in df.columns else F.element_at(F.split(file_path, "/"), -2)
    tagged = df.select(
        run.cast("string").alias("run_id"),
        file_path.alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_seq"),
        *[F.col(c).cast("string").alias(c) if c in df.columns else F.lit(None).cast("string").alias(c)
          for c in SAMPLE_COLUMNS],
    )
    numbered = with_row_id(tagged, ["_start", "_seq"], by=["_file"])
    return numbered.select("run_id", "row_no", *SAMPLE_COLUMNS)


def list_fastqs(spark: SparkSession, root: str, root_depth: int | None = None) -> DataFrame:
    """FASTQ files (R1, R2, R3) under ``root`` -> (run_id, project_id, path, mate, bytes, modified_at).

    Uses the binary-file source with a name filter and selects only the path,
    length and modification time, so file contents are never read. A file
    directly in a run folder belongs to 'Undetermined'; index (I1) files are
    left out.
    """
    depth = root_depth if root_depth is not None else len(root.rstrip("/").split("/"))
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*_001.fastq.gz")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(F.regexp_replace("path", "^file:", "").alias("path"), F.col("length").alias("bytes"), "modificationTime")
    )
    fq = files.filter(F.col("path").rlike(FASTQ_FILE)).filter(mate_of(F.col("path")).isNotNull())
    return fq.select(
        run_of(F.col("path"), depth).alias("run_id"),
        project_of(F.col("path"), depth).alias("project_id"),
        "path",
        mate_of(F.col("path")).alias("mate"),
        "bytes",
        F.col("modificationTime").alias("modified_at"),
    )


def read_whitelist(spark: SparkSession, path: str) -> DataFrame:
    """Barcodes, one per line -> ``cb`` rows as written (cleaning happens in ``clean_whitelist``)."""
    return spark.read.text(path).select(F.col("value").alias("cb"))


def read_fasta(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """FASTA text files -> numbered lines ``(line_no, text)`` in file order, files one after another.

    Pass the result to ``sources.genome.genome_chunks``.
    """
    from picoseq.operators.ordering import with_row_id

    df = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("text"),
    )
    return with_row_id(df, ["_file", "_start", "_seq"], name="line_no").select("line_no", "text")
