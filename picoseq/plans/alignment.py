"""Alignment jobs: genome chunks, insert placements, unmapped reads and outcome statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picoseq.functions.dna import MIN_INSERT
from picoseq.operators import align
from picoseq.operators.skew import spread_join
from picoseq.plans import inputs
from picoseq.plans.reads import trimmed_inserts, trimmed_reads
from picoseq.session import cut_lineage
from picoseq.sources.genome import genome_chunks as chunks_of


def genome_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The FASTA genome as upper-cased chunks with chromosome and 0-based offset."""
    return chunks_of(inputs.genome_lines(spark, folder))


GENOME_CHUNKS_SQL = """
WITH l AS (
    SELECT line_no, text, starts_with(text, '>') AS hdr,
           CASE WHEN starts_with(text, '>') THEN regexp_extract(text, '^>(\\S+)', 1) END AS name,
           CASE WHEN starts_with(text, '>') OR text = '' THEN 0 ELSE length(text) END AS len
    FROM genome_fasta
),
c AS (
    SELECT *, coalesce(sum(len) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
           max(CASE WHEN hdr THEN line_no END) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hline
    FROM l
)
SELECT h.name AS chrom, (c.before - h.before)::BIGINT AS "offset", upper(c.text) AS seq
FROM c JOIN c h ON h.line_no = c.hline
WHERE NOT c.hdr AND c.text <> ''
"""


def placements(spark: SparkSession, folder: str) -> DataFrame:
    """The best placements of the distinct trimmed inserts, with their locus count."""
    return align.place_inserts(trimmed_inserts(spark, folder), genome_chunks(spark, folder))


def align_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Kept placements of every distinct insert: best score only, at most 50 loci."""
    return align.accepted(placements(spark, folder)).select(
        "insert", "chrom", "start", "end", "strand", "nm", "score", "nh"
    )


def with_outcome(inserts: DataFrame, placed: DataFrame) -> DataFrame:
    """Add the alignment ``outcome`` to rows carrying ``insert`` and ``insert_len``."""
    loci = placed.select("insert", "loci").distinct()
    return spread_join(inserts, loci, "insert", "left").withColumn("outcome", align.outcome(MIN_INSERT)).drop("loci")


def reads_and_placements(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Distinct reads with their inserts, and the best placements of those; both written once."""
    reads = cut_lineage(trimmed_reads(spark, folder).select("run_id", "read_id", "insert", "insert_len"))
    kept = reads.filter(F.col("insert_len") >= MIN_INSERT)
    return reads, cut_lineage(align.place_inserts(kept, genome_chunks(spark, folder)))


def unplaced(reads: DataFrame, placed: DataFrame) -> DataFrame:
    """Reads without a kept placement, with the ``reason``."""
    out = with_outcome(reads, placed).filter(F.col("outcome").isin("too_short", "too_many", "unmapped"))
    return out.select(
        "run_id",
        "read_id",
        "insert",
        F.when(F.col("outcome") == "too_many", "too_many_loci")
        .when(F.col("outcome") == "unmapped", "no_placement")
        .otherwise("too_short")
        .alias("reason"),
    )


def unmapped_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Reads with no kept placement and why: too short, too many loci or no placement."""
    return unplaced(*reads_and_placements(spark, folder)).drop("insert")


def alignment_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: reads placed uniquely, at several loci, at too many loci, unmapped or too short."""
    # Counted per insert first: the join sees a frequent insert once, not once per read.
    reads = trimmed_reads(spark, folder).groupBy("run_id", "insert", "insert_len")
    inserts = cut_lineage(reads.agg(F.count(F.lit(1)).alias("reads")))
    placed = align.place_inserts(inserts.filter(F.col("insert_len") >= MIN_INSERT), genome_chunks(spark, folder))
    return with_outcome(inserts, placed).groupBy("run_id", "outcome").agg(F.sum("reads").alias("reads"))


def write_sorted_alignments(spark: SparkSession, folder: str, out: str) -> None:
    """Write accepted alignments range-partitioned and sorted by position, unmapped reads last."""
    from picoseq.sinks.files import write_alignments

    write_alignments(sorted_alignment_export(spark, folder), out)


def sorted_alignment_export(spark: SparkSession, folder: str) -> DataFrame:
    """One row per read and kept placement, plus one row per unplaced read with its reason.

    Sorted by chromosome (natural order), start and strand, unplaced reads
    last; ``hi`` numbers a read's placements.
    """
    from picoseq.operators.ordering import natural_chrom_rank
    from pyspark.sql import Window

    reads, placed = reads_and_placements(spark, folder)
    hits = spread_join(reads, align.accepted(placed), "insert")
    w = Window.partitionBy("read_id").orderBy("chrom", "start", "strand")
    hits = hits.withColumn("hi", F.row_number().over(w).cast("int")).withColumn(
        "unmapped_reason", F.lit(None).cast("string")
    )
    miss = unplaced(reads, placed)
    rows = hits.select(
        "run_id", "read_id", "insert", "chrom", "start", "end", "strand", "nm", "score", "nh", "hi",
        "unmapped_reason",
    ).unionByName(
        miss.select("run_id", "read_id", "insert", F.col("reason").alias("unmapped_reason")),
        allowMissingColumns=True,
    )
    return rows.withColumn("_unplaced", F.col("chrom").isNull()).withColumn(
        "_crank", natural_chrom_rank("chrom")
    ).orderBy("_unplaced", "_crank", "chrom", "start", "strand", "read_id").drop("_unplaced", "_crank")
