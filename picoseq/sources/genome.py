"""FASTA genome scan: text lines -> (chrom, offset, seq) chunks and alignment blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from picoseq.operators.ordering import fill_down, running_sum

# Bases per alignment block; blocks are extended by the longest read.
BLOCK = 1 << 16


def genome_chunks(lines: DataFrame) -> DataFrame:
    """FASTA lines ``(line_no, text)`` -> one upper-cased chunk per sequence line.

    A '>' line opens a sequence named by the text after '>' up to the first
    white space; ``offset`` is the 0-based count of that sequence's bases
    before the chunk. Offsets come from a bucketed prefix sum and the name
    from a bucketed fill-down, so no task holds a whole chromosome.
    """
    t = F.col("text")
    header = t.startswith(">")
    work = lines.select(
        "line_no",
        t.alias("text"),
        F.when(header, F.regexp_extract(t, r"^>(\S+)", 1)).alias("_name"),
        F.when(header | (t == ""), F.lit(0)).otherwise(F.length(t)).cast("long").alias("_len"),
    )
    work = running_sum(work, "line_no", "_len", "_before")
    work = work.withColumn("_head_at", F.when(header, F.col("_before")))
    work = fill_down(work, "line_no", ["_name", "_head_at"])
    return work.filter(~header & (t != "") & F.col("_name").isNotNull()).select(
        F.col("_name").alias("chrom"),
        (F.col("_before") - F.col("_head_at")).alias("offset"),
        F.upper(t).alias("seq"),
    )


def genome_blocks(chunks: DataFrame, block: int = BLOCK, overlap: int = 256) -> DataFrame:
    """Chunks -> blocks of about ``block`` bases, each extended by the next ``overlap`` bases.

    Columns: chrom, block_id, block_start (0-based), core_len, seq (core plus
    extension). Every genome position is the start of exactly one block core;
    the extension lets a read that starts near the end of a core be compared
    in full. ``overlap`` must not exceed ``block``.
    """
    if overlap > block:
        raise ValueError("overlap must not exceed the block size")
    # Long lines (a FASTA written one sequence per line) are cut into pieces
    # first, so a block never depends on one huge row.
    piece = 4096
    chunks = chunks.select(
        "chrom",
        F.explode(F.sequence(F.lit(0), F.floor((F.length("seq") - 1) / F.lit(piece)).cast("int"))).alias("_i"),
        "offset",
        "seq",
    ).select(
        "chrom",
        (F.col("offset") + F.col("_i") * piece).alias("offset"),
        F.expr(f"substr(seq, _i * {piece} + 1, {piece})").alias("seq"),
    )
    chunks = chunks.withColumn("block_id", F.floor(F.col("offset") / F.lit(block)).cast("long"))

    def joined(pieces: DataFrame) -> DataFrame:
        parts = pieces.groupBy("chrom", "block_id").agg(
            F.min("offset").alias("block_start"),
            F.array_sort(F.collect_list(F.struct("offset", "seq"))).alias("_parts"),
        )
        text = F.array_join(F.transform("_parts", lambda p: p["seq"]), "")
        return parts.select("chrom", "block_id", "block_start", text.alias("core"))

    cores = joined(chunks)
    # A block's first piece starts less than a piece after the block's border.
    first = chunks.filter(F.col("offset") - F.col("block_id") * block < piece + overlap)
    nxt = joined(first).select(
        "chrom",
        (F.col("block_id") - 1).alias("block_id"),
        F.substring("core", 1, overlap).alias("_ext"),
    )
    return cores.join(nxt, ["chrom", "block_id"], "left").select(
        "chrom", "block_id", "block_start",
        F.length("core").alias("core_len"),
        F.concat(F.col("core"), F.coalesce(F.col("_ext"), F.lit(""))).alias("seq"),
    )
