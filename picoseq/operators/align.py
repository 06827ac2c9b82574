"""Gapless end-to-end alignment of trimmed inserts to the genome, on both strands.

Only distinct inserts are aligned, so a dominant miRNA costs one alignment.
A placement of an insert of length n with nm mismatches (N always a
mismatch) is accepted when nm <= 1, 20 * nm <= n and n - nm >= 16; only the
best-scoring placements (score = n - 2 * nm) are kept, and inserts with more
than 50 of them are dropped.

Plan:
  * Pass 1 finds exact placements: the first 16 bases of the insert (or of
    its reverse complement) are equi-joined to the genome's 16-mers and the
    whole window is compared for equality.
  * Pass 2 runs only for inserts of 20 or more bases without an exact
    placement. Their first 20 bases are cut into blocks of 4. A single mismatch
    leaves all blocks but one exact, so the seeds that leave out one block each find
    every placement, whatever the insert's length. These seeds of 16 bases rarely
    occur by chance even in a genome of billions of bases. A candidate found by
    several seeds is kept from the first.

The genome is never shuffled. Its blocks are first searched with a filter of fixed size, a
bit table of all seeds, and only the positions that pass it are joined to the seeds. They
take the bases ahead of them along; only inserts longer than that fetch their windows
from the blocks afterwards.

A repeat of the genome has many copies, and many inserts come from it. Positions with the
same bases ahead are therefore compared with an insert once, and an insert with more best
placements than allowed is only counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from picoseq.functions.dna import revcomp
from picoseq.session import cut_lineage
from picoseq.sources.genome import genome_blocks

MAX_MISMATCH = 1
MAX_LOCI = 50
MIN_MATCHED = 16
# A seed is one or more stretches of a query: (first base, length).
EXACT_SEED = [[(0, 16)]]
# All but one of the blocks 0-3, 4-7, 8-11, 12-15 and 16-19; the seed's number is that of the block left out.
ONE_MISMATCH_SEEDS = [[(4, 16)], [(0, 4), (8, 12)], [(0, 8), (12, 8)], [(0, 12), (16, 4)], [(0, 16)]]
SEEDED = 20
SEED_BASES = 16
# Seed tables above this size are joined by shuffle instead of broadcast.
SEED_BROADCAST_BYTES = 64 << 20
# The filter has 16 to 32 bits for each seed, as a power of two up to this one. Beyond it
# more positions pass that match no seed.
FILTER_BITS = 30
FILTER_PARTS = 64
# What a seed takes beside the insert and its query.
SEED_BYTES = 80
# Bases that a position of the genome can carry.
AHEAD = 128
# Bases per genome block.
BLOCK = 1 << 14


def _queries(inserts: DataFrame) -> DataFrame:
    """(insert, strand, q): the insert on '+', its reverse complement on '-'."""
    return inserts.select(
        "insert",
        F.explode(
            F.array(
                F.struct(F.lit("+").alias("strand"), F.col("insert").alias("q")),
                F.struct(F.lit("-").alias("strand"), revcomp("insert").alias("q")),
            )
        ).alias("_s"),
    ).select("insert", F.col("_s.strand").alias("strand"), F.col("_s.q").alias("q"))


def seed_codes(seq: bytes, seeds: list[list[tuple[int, int]]], count: int) -> tuple[np.ndarray, np.ndarray]:
    """Each seed's key at the first ``count`` positions (a row for each seed), and whether all its bases are known."""
    reach = max(first + size for seed in seeds for first, size in seed)
    bases = np.full(count + reach, 4, np.uint8)
    own = np.frombuffer(seq, np.uint8)[: len(bases)]
    for code, base in enumerate(b"ACGT"):
        bases[: len(own)][own == base] = code
    unknown, bases = bases > 3, bases.astype(np.int64)
    codes, known = np.empty((len(seeds), count), np.int64), np.ones((len(seeds), count), bool)
    for i, seed in enumerate(seeds):
        codes[i] = i
        for at in (first + j for first, size in seed for j in range(size)):
            codes[i] <<= 2
            codes[i] |= bases[at : at + count]
            known[i] &= ~unknown[at : at + count]
    return codes, known


def _places(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The two places of each key in a filter of 2 ** ``size`` bits."""
    mixed = keys.view(np.uint64) * np.uint64(0x9E3779B185EBCA87)
    return mixed >> np.uint64(64 - size), mixed >> np.uint64(12) & np.uint64((1 << size) - 1)


def seed_filter(keys: DataFrame, size: int) -> np.ndarray:
    """2 ** ``size`` bits in which both places of every ``key`` are set."""
    part_bits = size - (FILTER_PARTS - 1).bit_length()

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.unique(np.concatenate(_places(np.asarray(batch.column(0)), size))).astype(np.int64)
            columns = found >> part_bits, found & (1 << part_bits) - 1
            yield pa.record_batch([pa.array(c.astype(np.int32)) for c in columns], ["part", "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits: dict[int, np.ndarray] = {}
        for batch in batches:
            part, place = (np.asarray(column) for column in batch.columns)
            for own in np.unique(part).tolist():
                bits.setdefault(own, np.zeros(1 << part_bits, bool))[place[part == own]] = True
        packed = [np.packbits(own, bitorder="little").tobytes() for own in bits.values()]
        yield pa.record_batch([pa.array(list(bits), pa.int32()), pa.array(packed, pa.binary())], ["part", "bits"])

    moved = keys.select("key").mapInArrow(places, "part int, place int").repartition(FILTER_PARTS, "part")
    found = moved.mapInArrow(pack, "part int, bits binary").toArrow()
    bits = np.zeros((FILTER_PARTS, 1 << part_bits - 3), np.uint8)
    for part, own in zip(found["part"].to_pylist(), found["bits"].to_pylist()):
        bits[part] = np.frombuffer(own, np.uint8)
    return bits.reshape(-1)


def _set(bits: np.ndarray, place: np.ndarray) -> np.ndarray:
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _ahead(seq: bytes, pos: np.ndarray, bases: int) -> pa.Array:
    """The next ``bases`` bases of a block from each position on, fewer at its end."""
    padded = np.frombuffer(seq + bytes(bases), np.uint8)
    inside = np.arange(bases) < (len(seq) - pos)[:, None]
    ends = np.concatenate([[0], np.cumsum(inside.sum(axis=1))]).astype(np.int32)
    data = np.lib.stride_tricks.sliding_window_view(padded, bases)[pos][inside] if bases else padded
    return pa.Array.from_buffers(pa.string(), len(pos), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])


def seed_positions(blocks: DataFrame, keys: DataFrame, seeds: list[list[tuple[int, int]]], ahead: int) -> DataFrame:
    """Where the genome has the seeds in ``keys``, and few others: ``chrom``, ``block_id``, ``start``, ``key``
    and ``window``, the next ``ahead`` bases."""
    size = min(FILTER_BITS, max(16, (16 * keys.count()).bit_length()))
    shared = blocks.sparkSession.sparkContext.broadcast(seed_filter(keys, size))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chrom, block_id, first, count, seq in zip(*batch.columns):
                seq, count = seq.as_py(), count.as_py()
                codes, known = seed_codes(seq, seeds, count)
                pos = np.broadcast_to(np.arange(count), codes.shape)[known]
                found = codes[known]
                for i in range(2):
                    passed = _set(shared.value, _places(found, size)[i])
                    found, pos = found[passed], pos[passed]
                place = pa.repeat(chrom, len(pos)), pa.repeat(block_id, len(pos)), pa.array(pos + first.as_py() + 1)
                yield pa.record_batch([*place, pa.array(found), _ahead(seq, pos, ahead)], names)

    names = ["chrom", "block_id", "start", "key", "window"]
    return blocks.select("chrom", "block_id", F.col("block_start").cast("long"), "core_len", "seq").mapInArrow(
        search, "chrom string, block_id long, start long, key long, window string"
    )


def candidate_texts(
    blocks: DataFrame,
    queries: DataFrame,
    seeds: list[list[tuple[int, int]]],
    small: bool,
    longest: int | None = None,
    max_places: int | None = None,
) -> DataFrame:
    """Texts of the genome that agree with a query in at least one seed.

    ``queries`` has ``strand`` and ``q``, the bases of an insert as they read on '+', and is read
    several times. Returns these with the ``insert``, its length ``n``, ``seed`` (its number),
    ``window`` (the genome's bases under the query), ``copies`` and ``places``, the ``chrom``
    and ``start`` of each copy, or null if there are more than ``max_places``. A text that goes on differently in the genome can come in several rows.
    Seeds with an unknown base find nothing. With ``small`` the seeds are broadcast.
    ``longest`` is the greatest length of a query, if known.
    """
    texts = (f"concat({', '.join(f'substr(q, {first + 1}, {size})' for first, size in seed)})" for seed in seeds)
    # Each query moves once for every seed, so what follows from its bases is derived again afterwards.
    keys = queries.select("strand", "q", F.posexplode(F.expr(f"array({', '.join(texts)})")).alias("_seed", "_bases"))
    keys = keys.filter(F.col("_bases").rlike(f"^[ACGT]{{{SEED_BASES}}}$")).select(
        "strand",
        "q",
        (
            F.shiftleft(F.col("_seed").cast("long"), 2 * SEED_BASES)
            + F.conv(F.translate("_bases", "ACGT", "0123"), 4, 10).cast("long")
        ).alias("key"),
    )
    ahead = longest if longest and longest <= AHEAD else 0
    found = seed_positions(blocks, keys, seeds, ahead)
    keys = F.broadcast(keys) if small else keys
    place = F.struct("chrom", "start")
    if ahead:
        # Dealt by seed, the positions are grouped where they are joined.
        found = found.repartition("key").groupBy("key", "window").agg(
            F.count(F.lit(1)).alias("copies"), F.collect_list(place).alias("places")
        )
        if max_places is not None:
            found = found.withColumn("places", F.when(F.col("copies") <= max_places, F.col("places")))
        found = found.join(keys, "key").withColumn("window", F.expr("substr(window, 1, length(q))"))
    else:
        window = F.expr("CAST(substr(seq, CAST(start - block_start AS INT), length(q)) AS STRING)")
        found = found.drop("window").join(keys, "key").join(blocks, ["chrom", "block_id"]).withColumns(
            {"window": window, "copies": F.lit(1).cast("long"), "places": F.array(place)}
        )
    return found.filter("length(window) = length(q)").select(
        F.when(F.col("strand") == "+", F.col("q")).otherwise(revcomp("q")).alias("insert"),
        "strand",
        "q",
        F.length("q").alias("n"),
        F.shiftright("key", 2 * SEED_BASES).cast("int").alias("seed"),
        "window",
        "copies",
        "places",
    )


def candidates(
    blocks: DataFrame, queries: DataFrame, seeds: list[list[tuple[int, int]]], small: bool, longest: int | None = None
) -> DataFrame:
    """The rows of :func:`candidate_texts` for each copy, with its ``chrom`` and ``start``."""
    found = candidate_texts(blocks, queries, seeds, small, longest)
    return found.select("insert", "strand", "q", "n", "seed", "window", F.inline("places"))


def place_inserts(inserts: DataFrame, chunks: DataFrame, max_loci: int = MAX_LOCI) -> DataFrame:
    """The best placements of each distinct insert.

    ``chunks`` are genome chunks ``(chrom, offset, seq)``. Returns insert,
    chrom, start, end, strand, nm, score and ``loci`` (the insert's number of
    best placements). An insert with more than ``max_loci`` of them has a single row
    without a place. Blocks are extended by the longest insert, so a window
    is always compared in full.
    """
    ins = cut_lineage(inserts.select("insert").filter(F.length("insert") >= MIN_MATCHED).distinct())
    bases = F.length("insert")
    stats = ins.agg(F.count(F.lit(1)).alias("n"), F.max(bases).alias("longest"), F.sum(bases).alias("bases")).first()
    width = max(256, stats["longest"] or 0)
    seed_bytes = 2 * (stats["bases"] or 0) + SEED_BYTES * stats["n"]
    # Few bytes, but work for every task: a given number of partitions is never merged.
    tasks = int(inserts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = genome_blocks(chunks, block=max(BLOCK, width), overlap=width).repartition(tasks, "chrom", "block_id")
    blocks = cut_lineage(blocks.withColumn("seq", F.col("seq").cast("binary")))

    def found(queries: DataFrame, seeds: list[list[tuple[int, int]]]) -> DataFrame:
        small = 2 * len(seeds) * seed_bytes <= SEED_BROADCAST_BYTES
        return candidate_texts(blocks, _queries(queries), seeds, small, stats["longest"], max_loci)

    def placed(texts: DataFrame, nm: int) -> DataFrame:
        """Per insert: ``loci``, and the places with their strands unless there are too many."""
        places = F.transform("places", lambda p: F.struct(p["chrom"], p["start"], F.col("strand").alias("strand")))
        own = texts.select("insert", "copies", places.alias("places")).groupBy("insert").agg(
            F.sum("copies").alias("loci"), F.flatten(F.collect_list("places")).alias("places")
        )
        listed = F.when(F.col("loci") <= max_loci, F.col("places"))
        return cut_lineage(own.select("insert", "loci", F.lit(nm).alias("nm"), listed.alias("places")))

    exact = placed(found(ins, EXACT_SEED).filter("window = q AND instr(q, 'N') = 0"), 0)

    rest = cut_lineage(ins.filter(bases >= SEEDED).join(exact.select("insert"), "insert", "left_anti"))
    here = [f"substr({{}}, {4 * block + 1}, 4)" for block in range(SEEDED // 4)]
    changed = (f"WHEN {x.format('window')} != {x.format('q')} OR instr({x.format('q')}, 'N') > 0 THEN {i}" for i, x in enumerate(here))
    one = placed(
        found(rest, ONE_MISMATCH_SEEDS)
        .filter(f"seed = CASE {' '.join(changed)} ELSE 0 END")
        # Strings of one length are one edit apart only by a substitution; an unknown base never matches.
        .filter("levenshtein(translate(window, 'N', 'n'), q, 1) = 1"),
        1,
    )
    return exact.unionByName(one).select("insert", "nm", "loci", F.inline_outer("places")).select(
        "insert", "chrom", "start",
        (F.col("start") + bases - 1).alias("end"),
        "strand",
        "nm",
        (bases - 2 * F.col("nm")).cast("int").alias("score"),
        "loci",
    )


def accepted(placements: DataFrame, max_loci: int = MAX_LOCI) -> DataFrame:
    """Placements of inserts with at most ``max_loci`` best placements; ``nh`` is that count.

    ``max_loci`` is at most that of :func:`place_inserts`.
    """
    return placements.filter(F.col("loci") <= max_loci).withColumn("nh", F.col("loci").cast("int")).drop("loci")


def outcome(min_len: int = 15, max_loci: int = MAX_LOCI) -> Column:
    """'too_short', 'unique', 'multi', 'too_many' or 'unmapped' for an ``insert`` with its ``loci``, null if it has no placement."""
    return (
        F.when(F.length("insert") < min_len, "too_short")
        .when(F.col("insert").isNotNull() & F.col("loci").isNull(), "unmapped")
        .when(F.col("loci") == 1, "unique")
        .when(F.col("loci") <= max_loci, "multi")
        .when(F.col("loci") > max_loci, "too_many")
    )
