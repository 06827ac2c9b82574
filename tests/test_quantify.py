"""UMI collapse, count matrices and multi-gene sharing on invented molecules."""

import random

import pytest
from pyspark.sql import functions as F

from picoseq.operators import genes as gn
from picoseq.operators import quantify as q
from tests.test_gene_counts import components

MOL = "run_id string, sample_id string, cb string, insert string, umi string, reads long"


def test_umi_chain_is_one_molecule(spark):
    rows = [
        ("r", "s", "C1", "I", "AAAACCCC", 3), ("r", "s", "C1", "I", "AAAACCCG", 1),
        ("r", "s", "C1", "I", "AAAACCGG", 1), ("r", "s", "C1", "I", "TTTTGGGG", 2),
        ("r", "s", "C2", "I", "AAAACCCC", 5),
    ]
    out = {r.cb: (r.reads, r.umis, r.molecules) for r in q.umi_components(spark.createDataFrame(rows, MOL)).collect()}
    assert out == {"C1": (7, 4, 2), "C2": (5, 1, 1)}


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_umis_move_once(spark):
    rng = random.Random(4)
    cells = {f"C{i}": {"".join(rng.choices("AC", k=5)) + "GGG" for _ in range(rng.randint(1, 12))} for i in range(200)}
    mol = spark.createDataFrame([("r", "s", c, "I", u, 1) for c, umis in cells.items() for u in umis], MOL)
    counted = q.umi_components(mol)
    assert plan_of(counted).count("Exchange") == 1
    assert {r.cb: r.molecules for r in counted.collect()} == {c: components(umis) for c, umis in cells.items()}
    linked = {(r.cb, r.molecule) for r in q.with_molecule(mol).collect()}
    assert len(linked) == sum(map(components, cells.values())) and all(u in cells[c] for c, u in linked)


def test_barcode_rank_and_called_cells(spark):
    rows = [("r", "s", f"C{i:02d}", "I", "A" * 7 + "C", 1) for i in range(3)]
    rows += [("r", "s", "C99", f"I{j}", "ACGTACG" + "T", 1) for j in range(40)]
    seq = q.sequence_counts(spark.createDataFrame(rows, MOL))
    ranks = [(r.cb, r.umis, r.rank) for r in q.barcode_rank(seq).orderBy("rank").collect()]
    assert ranks[0] == ("C99", 40, 1) and [r[2] for r in ranks] == [1, 2, 3, 4]
    called = q.called_cells(q.cell_totals(seq)).collect()
    assert [r.cb for r in called] == ["C99"]


GM = "run_id string, sample_id string, cb string, insert string, umi string, reads long, genes array<string>"


@pytest.mark.parametrize("method", ["Uniform", "PropUnique", "Rescue", "EM"])
def test_sharing_conserves_molecules(spark, method):
    rows = [
        ("r", "s", "C", "i1", "AAAAAAAC", 2, ["G1"]), ("r", "s", "C", "i2", "CCCCCCCA", 1, ["G1"]),
        ("r", "s", "C", "i3", "GGGGGGGA", 1, ["G2"]), ("r", "s", "C", "i4", "TTTTTTTA", 1, ["G1", "G2"]),
        ("r", "s", "C", "i5", "AACCAACC", 1, ["G1", "G2", "G3"]), ("r", "s", "C", "i6", "GGTTGGTT", 1, ["G3", "G4"]),
        ("r", "s", "C", "i7", "AAAAAAAC", 1, ["G1", "G2"]),   # a UMI already counted for one gene: not shared
        ("r", "s", "D", "i4", "ACACACAC", 1, ["G1", "G2"]),   # a cell without single-gene support
    ]
    mg = spark.createDataFrame(rows, GM)
    single = gn.single_gene_counts(mg)
    classes = gn.multi_gene_classes(mg)
    assert classes.agg(F.sum("molecules")).first()[0] == 4
    out = gn.distribute(single, classes, method).collect()
    assert abs(sum(r.umis for r in out) - 7) < 1e-6
    d = {(r.cb, r.gene_id): r.umis for r in out}
    assert abs(d[("D", "G1")] - 0.5) < 1e-6 and abs(d[("D", "G2")] - 0.5) < 1e-6
    if method == "PropUnique":
        assert abs(d[("C", "G1")] - (2 + 2 / 3 + 2 / 3)) < 1e-6


def test_cells_settle_together_as_each_alone(spark):
    rng = random.Random(6)
    cells = [("r", "s", f"C{i}") for i in range(60)]
    single = [(*c, f"G{g}", rng.randint(1, 9)) for c in cells for g in range(8) if rng.random() < 0.5]
    classes = [(*c, [f"G{g}" for g in sorted(rng.sample(range(8), k))], rng.randint(1, 20)) for c in cells for k in (2, 3, 5)]
    cell = "run_id string, sample_id string, cb string"
    single_of = lambda rows: spark.createDataFrame(rows, f"{cell}, gene_id string, umis long")
    classes_of = lambda rows: spark.createDataFrame(rows, f"{cell}, genes array<string>, molecules long")
    together = gn.em_shares(single_of(single), classes_of(classes))
    # Whole batches of cells are passed to Python, not one cell at a time.
    assert "InPandas" not in plan_of(together)
    found = {(r.cb, r.gene_id): r.shared for r in together.collect()}
    for c in cells[:3]:
        alone = gn.em_shares(*(make([r for r in rows if r[2] == c[2]]) for make, rows in ((single_of, single), (classes_of, classes))))
        own = {(r.cb, r.gene_id): r.shared for r in alone.collect()}
        assert own == pytest.approx({k: v for k, v in found.items() if k[0] == c[2]})
        assert sum(own.values()) == pytest.approx(sum(r[4] for r in classes if r[2] == c[2]))


def test_gene_sets_need_same_strand_and_span(spark):
    placements = spark.createDataFrame(
        [("A", "c", 100, 120, "+"), ("A", "c", 900, 920, "-"), ("B", "c", 5000, 5020, "+")],
        "insert string, chrom string, start long, end long, strand string",
    )
    genes = spark.createDataFrame(
        [("G1", "g1", "x", "c", 50, 110, "+"), ("G2", "g2", "x", "c", 115, 400, "-"),
         ("G3", "g3", "x", "c", 880, 950, "-"), ("G4", "g4", "x", "c", 880, 950, ".")],
        "gene_id string, gene_name string, gene_biotype string, chrom string, start long, end long, strand string",
    )
    sets = {r.insert: r.genes for r in gn.insert_genes(placements, genes).collect()}
    assert sets == {"A": ["G1", "G3", "G4"], "B": []}
    inside = {r.insert: r.genes for r in gn.insert_genes(placements, genes, contained=True).collect()}
    assert inside["A"] == ["G3", "G4"]
