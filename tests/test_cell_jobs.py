"""Marker genes, tRNA fragments, molecules and hopped reads on small made-up tables."""

import random
from itertools import product

import pytest

from picoseq.operators import genes as gn
from picoseq.operators import quantify as q


def test_marker_scores_match_all_pairs(spark):
    rng = random.Random(2)
    cells = [("r", s, f"c{i}") for s in "ABC" for i in range(6)] + [("one", "A", "c0")]
    counts = [(*c, g, rng.randint(1, 3)) for c in cells for g in "xyz" if g == "x" or rng.random() < 0.5]
    counts.append(("r", "A", "not a cell", "x", 9))
    out = gn.marker_scores(
        spark.createDataFrame(counts, "run_id string, sample_id string, cb string, gene_id string, umis long"),
        spark.createDataFrame(cells, "run_id string, sample_id string, cb string"),
    ).collect()
    umis = {c[:4]: c[4] for c in counts}
    total = {c: sum(umis.get((*c, g), 0) for g in "xyz") for c in cells}
    level = {(c, g): umis.get((*c, g), 0) / total[c] for c in cells for g in "xyz"}
    assert {(r.run_id, r.sample_id, r.gene_id) for r in out} == set(product("r", "ABC", "xyz"))
    for r in out:
        own, others = ([level[c, r.gene_id] for c in cells if c[0] == "r" and (c[1] == r.sample_id) == side] for side in (True, False))
        wins = sum((a > b) + (a == b) / 2 for a in own for b in others)
        assert r.auc == pytest.approx(wins / len(own) / len(others))
        assert (r.cells_with, r.others_with) == (sum(map(bool, own)), sum(map(bool, others)))


def test_trna_fragments(spark):
    where = "chrom string, start long, end long, strand string"
    parts = spark.createDataFrame(
        [("tRNA-Leu-TTA", "tRNA", "chr1", 100, 180, "+"), ("tRNA-Leu-TTA", "tRF5", "chr1", 100, 130, "+"),
         ("tRNA-Leu-TTA", "tRF3", "chr1", 150, 180, "+"), ("tRNA-Ala-AGC", "tRNA", "chr2", 100, 180, "+")],
        f"trna string, part string, {where}",
    )
    placed = spark.createDataFrame(
        [("five", "chr1", 100, 120, "+"), ("three", "chr1", 155, 180, "+"), ("body", "chr1", 120, 140, "+"),
         ("outside", "chr1", 90, 120, "+"), ("reverse", "chr1", 100, 120, "-"),
         ("several", "chr1", 100, 120, "+"), ("several", "chr2", 100, 120, "+")],
        f"insert string, {where}",
    )
    out = {r.insert: (r.trna, r.fragment) for r in gn.trna_fragments(placed, parts).collect()}
    assert out == {i: ("tRNA-Leu-TTA", f) for i, f in [("five", "tRF5"), ("three", "tRF3"), ("body", "tRNA")]}


MOLECULES = "run_id string, sample_id string, cb string, insert string, umi string, reads long"


def test_linked_umis_share_a_molecule(spark):
    umis = ["AAAAAAAC", "AAAAAACC", "AAAAACCC", "GGGGGGGT", "TTTTTTGG"]
    mol = spark.createDataFrame([("r", "A", "c", "i", u, 1) for u in umis] + [("r", "A", "c", "j", "AAAAAACC", 1)], MOLECULES)
    out = {(r.insert, r.umi): r.molecule for r in q.with_molecule(mol).collect()}
    assert out == {("i", u): umis[0] if n < 3 else u for n, u in enumerate(umis)} | {("j", "AAAAAACC"): "AAAAAACC"}
    assert {r.insert: r.molecules for r in q.umi_components(mol).collect()} == {"i": 3, "j": 1}


def test_hopped_reads(spark):
    rows = [("A", "u1", 8), ("B", "u1", 2), ("A", "u2", 7), ("B", "u2", 2), ("B", "u3", 1)]
    mol = spark.createDataFrame([("r", s, "c", "i", u, n) for s, u, n in rows], MOLECULES)
    out = {r.sample_id: tuple(r)[2:] for r in q.hopping_report(q.mark_hopped(mol)).collect()}
    assert out == {"A": (15, 2, 8, 1), "B": (5, 3, 1, 1)}
