"""Alignment against a brute-force scan of the genome, on the small tables and on invented reads."""

import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from picoseq.operators import align
from picoseq.plans import alignment
from picoseq.sources.genome import genome_blocks, genome_chunks
from tests.brute import genome_from_lines, insert_of, placements, revcomp


def test_small_tables_match_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = alignment.align_reads(spark, folder).toPandas()
    genome = genome_from_lines(pd.read_parquet(f"{folder}/genome_fasta.parquet"))
    cl = pd.read_parquet(f"{folder}/seq_clusters.parquet")
    want = []
    for ins in sorted({insert_of(r["seq"]) for r in cl["r3"]}):
        if len(ins) < 15:
            continue
        p = placements(ins, genome)
        if 0 < len(p) <= 50:
            want += [(ins, c, s, st, nm, len(p)) for c, s, st, nm in p]
    g = sorted(zip(got["insert"], got["chrom"], got["start"], got["strand"], got["nm"], got["nh"]))
    assert g == sorted(want)


@pytest.mark.parametrize("limit", [0, align.SEED_BROADCAST_BYTES], ids=["shuffled seeds", "broadcast seeds"])
def test_invented_genome_edge_cases(spark, monkeypatch, limit):
    monkeypatch.setattr(align, "SEED_BROADCAST_BYTES", limit)
    # Made-up genome: a unit repeated across the block boundary, lower case and N stretches.
    rnd_unit = "ACGTTGCAAGCTTCGATCGGATCCTAGCTAGGCTTAACG"
    seq = "N" * 30 + rnd_unit + "ttagc" * 10 + rnd_unit + "GATTACA" * 9 + "N" * 5
    lines = [(1, ">chrT test")] + [(i + 2, seq[i * 60:(i + 1) * 60]) for i in range((len(seq) + 59) // 60)]
    lines_df = spark.createDataFrame(lines, "line_no long, text string")
    chunks = genome_chunks(lines_df)
    genome = {"chrT": seq.upper()}
    inserts = [
        rnd_unit[:16],                               # 16 bases, two loci
        rnd_unit[:15],                               # 15 bases never aligns
        rnd_unit[:19][:5] + "A" + rnd_unit[6:19],    # one mismatch at 19 bases: rejected
        rnd_unit[:20][:7] + "T" + rnd_unit[8:20],    # one mismatch at 20 bases: accepted
        revcomp(rnd_unit[3:30]),                     # minus strand
        "TTAGCTTAGCTTAGCTTAGCTTAGC",                 # soft-masked repeat
        "GATTACAGATTACAGATTACANNN",                  # runs into N
    ]
    df = spark.createDataFrame([(i,) for i in inserts], "insert string")
    got = sorted(
        (r.insert, r.chrom, r.start, r.strand, r.nm)
        for r in align.accepted(align.place_inserts(df, chunks)).collect()
    )
    want = sorted(
        (i, c, s, st, nm) for i in inserts if len(i) >= 16 for (c, s, st, nm) in placements(i, genome)
        if len(placements(i, genome)) <= 50
    )
    assert got == want
    assert not any(g[0] == inserts[1] for g in got)


def test_seeds_find_few_places_by_chance(spark):
    rng = random.Random(6)
    genome = "".join(rng.choices("ACGT", k=2_000_000))  # made up
    chunks = spark.createDataFrame([("chrT", i, genome[i : i + 10_000]) for i in range(0, len(genome), 10_000)], "chrom string, offset long, seq string")
    inserts, want = [], []
    for n in [20, 21, 22, 23, 30, 60] * 50:
        at, wrong = rng.randrange(len(genome) - n), rng.randrange(n)
        own = genome[at : at + n]
        own = own[:wrong] + rng.choice("ACGTN".replace(own[wrong], "")) + own[wrong + 1 :]
        inserts.append((own,))
        want.append((own, at + 1))
    queries = spark.createDataFrame(inserts, "insert string").selectExpr("insert", "'+' strand", "insert q", "length(insert) n")
    blocks = genome_blocks(chunks, block=align.BLOCK, overlap=256).repartition(8).withColumn("seq", F.col("seq").cast("binary"))
    found = align.candidates(blocks, queries, align.ONE_MISMATCH_SEEDS, True).select("insert", "start").distinct().cache()
    assert set(want) <= {tuple(r) for r in found.collect()}
    # Two seeds of 10 bases would add about 4 places an insert.
    assert found.count() < 1.2 * len(want)
    placed = align.place_inserts(queries, chunks).filter("nm = 1 and strand = '+'")
    assert set(want) <= {(r.insert, r.start) for r in placed.collect()}


@pytest.mark.parametrize("ahead", [0, align.AHEAD], ids=["windows from blocks", "carried windows"])
def test_inserts_at_the_ends_of_blocks_and_chromosomes(spark, monkeypatch, ahead):
    monkeypatch.setattr(align, "AHEAD", ahead)
    rng = random.Random(9)
    genome = "".join(rng.choices("ACGT", k=align.BLOCK + 500))  # made up
    chunks = spark.createDataFrame([("chrT", i, genome[i : i + 100]) for i in range(0, len(genome), 100)], "chrom string, offset long, seq string")
    starts = [0, align.BLOCK - 10, align.BLOCK, len(genome) - 30]
    exact = [(genome[at : at + 30], at + 1, 0) for at in starts]
    other = {"A": "C", "C": "G", "G": "T", "T": "A"}
    near = [(t[:i] + other[t[i]] + t[i + 1 :], at, 1) for t, at, _ in exact for i in (0, 6, 11, 15, 19, 29)]
    beyond = [(genome[-29:] + "A", None, None)]
    inserts = spark.createDataFrame([(t,) for t, _, _ in exact + near + beyond], "insert string")
    got = {(r.insert, r.start, r.nm) for r in align.place_inserts(inserts, chunks).collect()}
    assert got == set(exact + near)


def test_only_positions_with_a_seed_are_moved(spark):
    rng = random.Random(10)
    genome = "".join(rng.choices("ACGT", k=200_000))  # made up
    blocks = spark.createDataFrame([("chrT", 0, 0, len(genome), genome.encode())], "chrom string, block_id long, block_start long, core_len int, seq binary")
    codes, _ = align.seed_codes(genome.encode(), align.EXACT_SEED, len(genome))
    keys = spark.createDataFrame([(int(k),) for k in codes[0, 1000:2000]], "key long")
    moved = align.seed_positions(blocks, keys, align.EXACT_SEED, 20).collect()
    assert {r.start for r in moved} >= set(range(1001, 2001))
    assert len(moved) < 0.03 * len(genome)
    assert all(r.window == genome[r.start - 1 : r.start + 19] for r in moved)


def test_copies_of_a_repeat_are_compared_once(spark):
    rng = random.Random(11)
    unit = "".join(rng.choices("ACGT", k=90))  # made up, as are the bases between its copies
    genome = "".join(unit + "".join(rng.choices("ACGT", k=60)) for _ in range(60))
    chunks = spark.createDataFrame([("chrT", 0, genome)], "chrom string, offset long, seq string")
    blocks = genome_blocks(chunks, block=align.BLOCK, overlap=256).withColumn("seq", F.col("seq").cast("binary"))
    other = {"A": "C", "C": "G", "G": "T", "T": "A"}
    near = [unit[5 : 5 + i] + other[unit[5 + i]] + unit[6 + i : 35] for i in range(30)]
    queries = spark.createDataFrame([(t,) for t in near], "insert string").selectExpr("insert", "'+' strand", "insert q", "length(insert) n")
    texts = align.candidate_texts(blocks, queries, align.ONE_MISMATCH_SEEDS, True, 30, align.MAX_LOCI).collect()
    assert {r.insert for r in texts} == set(near)
    assert len(texts) <= len(align.ONE_MISMATCH_SEEDS) * len(near)
    assert all(r.copies == 60 and r.places is None for r in texts)

    # The last bases of a copy and the first ones after it stand in one place only.
    inserts = spark.createDataFrame([(t,) for t in [*near, genome[70:100], unit[:30]]], "insert string")
    placed = align.place_inserts(inserts, chunks).collect()
    assert {(r.insert, r.start, r.nm, r.loci) for r in placed} == {
        *((t, None, 1, 60) for t in near), (unit[:30], None, 0, 60), (genome[70:100], 71, 0, 1)
    }
    assert len(placed) == len(near) + 2


@pytest.mark.parametrize("ahead", [0, 40], ids=["windows from blocks", "carried windows"])
def test_queries_move_without_what_their_bases_tell(spark, ahead):
    rng = random.Random(12)
    genome = "".join(rng.choices("ACGT", k=3000))  # made up
    blocks = spark.createDataFrame([("chrT", 0, 0, len(genome), genome.encode())], "chrom string, block_id long, block_start long, core_len int, seq binary")
    queries = spark.createDataFrame([("+", genome[100:130]), ("-", genome[500:540])], "strand string, q string")
    texts = align.candidate_texts(blocks, queries, align.ONE_MISMATCH_SEEDS, False, ahead)
    assert {(r.insert, r.strand, r.n, r.seed, r.window == r.q) for r in texts.collect()} == {
        row for i in range(5) for row in ((genome[100:130], "+", 30, i, True), (revcomp(genome[500:540]), "-", 40, i, True))
    }


def test_outcomes_of_reads(spark):
    inserts = ["A" * 14, "C" * 20, "G" * 20, "T" * 20, "AC" * 10, None]
    reads = spark.createDataFrame([(t, t and len(t)) for t in inserts], "insert string, insert_len int")
    placed = spark.createDataFrame([("C" * 20, 1), ("G" * 20, 2), ("G" * 20, 2), ("T" * 20, 51)], "insert string, loci long")
    got = [(r.insert, r.outcome) for r in alignment.with_outcome(reads, placed).collect()]
    assert sorted(got, key=str) == sorted(zip(inserts, ["too_short", "unique", "multi", "too_many", "unmapped", None]), key=str)
