"""FASTQ scans: numbered text lines -> records -> mate-paired reads, and file listings.

A record is four consecutive lines of one file starting at line 1, 5, 9, ...
(header, bases, separator, qualities); a quality line may start with '@', so
records are cut by line number, never by content. Mates R1/R2/R3 of a sample
are separate files and are paired by read id, so a record missing from one
mate drops only that read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from picoseq.sinks.versions import newest, write_newer

MATE_PATTERN = r"_(R[123])_001\.fastq(\.gz)?$"
FASTQ_FILE = r"_(R[123]|I1)_001\.fastq(\.gz)?$"


def mate_of(path: Column) -> Column:
    """'R1', 'R2' or 'R3' from a FASTQ file name; null for other files."""
    m = F.regexp_extract(path, MATE_PATTERN, 1)
    return F.when(m != "", m)


def file_set(path: Column) -> Column:
    """The path with its mate replaced, shared by the three mates of a sample."""
    return F.regexp_replace(path, MATE_PATTERN, "_R*_001.fastq$2")


def project_of(path: Column, root_depth: int = 1) -> Column:
    """Parent folder of a file below the run folder, 'Undetermined' for files in the run folder.

    ``root_depth`` is the number of leading folders before the run folder.
    """
    parts = F.split(path, "/")
    return F.when(F.size(parts) >= root_depth + 3, F.element_at(parts, -2)).otherwise(F.lit("Undetermined"))


def run_of(path: Column, root_depth: int = 1) -> Column:
    """The run folder name: the path segment after the leading folders."""
    return F.element_at(F.split(path, "/"), root_depth + 1)


def sample_of(path: Column) -> Column:
    """Sample name: the file name before '_S<number>_'."""
    name = F.element_at(F.split(path, "/"), -1)
    return F.regexp_extract(name, r"^(.*)_S[0-9]+_", 1)


def fastq_records(lines: DataFrame) -> DataFrame:
    """Lines ``(path, line_no, text)`` -> one row per complete record.

    Columns: path, record_no (0-based), read_id, seq, qual, complete (false
    for a record lacking lines). Lines are combined with a map-side partial
    aggregation on (path, record_no), so a group is never more than four lines.
    """
    rec = F.floor((F.col("line_no") - 1) / 4).cast("long")
    pos = ((F.col("line_no") - 1) % 4).cast("int")
    grouped = lines.select("path", rec.alias("record_no"), pos.alias("_pos"), "text").groupBy(
        "path", "record_no"
    ).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(F.col("_pos") == 0, F.col("text"))).alias("_h"),
        F.max(F.when(F.col("_pos") == 1, F.col("text"))).alias("seq"),
        F.max(F.when(F.col("_pos") == 3, F.col("text"))).alias("qual"),
    )
    return grouped.select(
        "path",
        "record_no",
        F.regexp_extract(F.col("_h"), "^@?([^ ]*)", 1).alias("read_id"),
        "seq",
        "qual",
        (F.col("_n") == 4).alias("complete"),
    )


def pair_mates(records: DataFrame, root_depth: int = 1) -> DataFrame:
    """Complete records -> one row per (file set, read id) present in all three mates."""
    ok = records.filter("complete").select(
        "path", "read_id", "seq", "qual", mate_of(F.col("path")).alias("mate"),
        file_set(F.col("path")).alias("fileset"),
    ).filter(F.col("mate").isNotNull())
    sides = []
    for m in ("R1", "R2", "R3"):
        low = m.lower()
        sides.append(
            ok.filter(F.col("mate") == m).select(
                "fileset", "read_id",
                F.col("seq").alias(f"{low}_seq"), F.col("qual").alias(f"{low}_qual"),
            )
        )
    paired = sides[0].join(sides[1], ["fileset", "read_id"]).join(sides[2], ["fileset", "read_id"])
    fs = F.col("fileset")
    return paired.select(
        run_of(fs, root_depth).alias("run_id"),
        project_of(fs, root_depth).alias("project_id"),
        sample_of(fs).alias("sample_id"),
        "read_id", "r1_seq", "r1_qual", "r2_seq", "r2_qual", "r3_seq", "r3_qual",
    )


def record_report(records: DataFrame) -> DataFrame:
    """Per file: complete records, truncated records and records out of step with R1.

    A record is out of step when the read id at its position differs from
    the R1 mate's read id at the same position.
    """
    r = records.withColumns({"fileset": file_set(F.col("path")), "mate": mate_of(F.col("path"))})
    r1 = r.filter(F.col("mate") == "R1").select("fileset", "record_no", F.col("read_id").alias("_r1"))
    joined = r.join(r1, ["fileset", "record_no"], "left")
    return joined.groupBy("path").agg(
        F.count_if("complete").alias("records"),
        F.count_if(~F.col("complete")).alias("truncated"),
        F.count_if(F.col("complete") & (F.col("_r1").isNull() | (F.col("_r1") != F.col("read_id")))).alias(
            "out_of_step"
        ),
    )


def read_fastq_text(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """FASTQ files (plain or gzipped) -> numbered lines ``(path, line_no, text)``.

    A gzipped file is one split, so the scan's row order within a file is
    the file order; lines are numbered per file after the scan.
    """
    from picoseq.operators.ordering import with_row_id

    df = (
        spark.read.text(paths)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_seq"),
            F.col("value").alias("text"),
        )
    )
    return with_row_id(df, ["_start", "_seq"], by=["path"], name="line_no").select("path", "line_no", "text")


def latest_files(listing: DataFrame) -> DataFrame:
    """Demultiplexed FASTQ files (R1-R3) of a listing, one row per path: the latest delivery.

    ``listing`` has (path, bytes, modified_at). Index reads, checksums and
    other files are left out. An upsert by path: the newest ``modified_at``
    wins.
    """
    fq = listing.filter(F.col("path").rlike(r"_R[123]_001\.fastq\.gz$"))
    latest = fq.groupBy("path").agg(
        F.max(F.struct("modified_at", "bytes")).alias("_k")
    )
    return latest.select(
        run_of(F.regexp_replace(F.col("path"), r"^(.*?)demux/", "demux/")).alias("run_id"),
        project_of(F.regexp_replace(F.col("path"), r"^(.*?)demux/", "demux/")).alias("project_id"),
        "path",
        mate_of(F.col("path")).alias("mate"),
        F.col("_k.bytes").alias("bytes"),
        F.col("_k.modified_at").alias("modified_at"),
    )


def merge_manifest(current: DataFrame, listing: DataFrame) -> DataFrame:
    """Merge a new listing into a manifest by path; the newer ``modified_at`` wins."""
    cols = ["path", "bytes", "modified_at"]
    return latest_files(current.select(*cols).unionByName(listing.select(*cols)))


def update_manifest(listing: DataFrame, manifest: str) -> DataFrame:
    """Merge a new listing into the manifest stored in the folder ``manifest``, and return the new one.

    Listings may come late or twice: the table is the same in whichever order they are
    merged. The new table replaces the old one in a single step.
    """
    current = newest(listing.sparkSession, manifest)
    merged = latest_files(listing) if current is None else merge_manifest(current, listing)
    return write_newer(merged, manifest)
