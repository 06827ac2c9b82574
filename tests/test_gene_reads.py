"""Values of the gene jobs on reads, against tables that are tested by themselves."""

import os

import pandas as pd
import pytest

from picoseq.operators import genes as gn
from picoseq.plans import genes


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def assigned(spark, folder):
    return genes.assign_genes(spark, folder).toPandas().set_index("read_id")


def test_cells_hold_one_read_per_molecule(spark, folder, assigned):
    cells = genes.split_by_cell(spark, folder).toPandas()
    mol = genes.molecule_reads(spark, folder).toPandas()
    key = ["run_id", "sample_id", "cb", "umi", "insert"]
    assert sorted(map(tuple, cells[[*key, "reads"]].values)) == sorted(map(tuple, mol[[*key, "reads"]].values))
    for row in cells.itertuples():
        want = assigned.loc[row.read_id].genes if row.read_id in assigned.index else []
        assert list(row.genes) == list(want)


def test_molecules_count_once_in_a_round(spark):
    # Made-up molecules: insert, UMI and reads of one cell.
    rows = [("s1", "AAAACCCC", 5), ("s1", "AAAACCCT", 1), ("s2", "AAAACCCC", 2), ("s2", "GGGGTTTT", 1),
            ("x1", "AAAACCCC", 4), ("x1", "AAAACCCG", 1), ("x2", "CCCCCCCA", 3), ("none", "TTTTAAAA", 9)]
    mol = spark.createDataFrame([("r", "s", "c", *row) for row in rows], "run_id string, sample_id string, cb string, insert string, umi string, reads long")
    rounds = spark.createDataFrame(
        [("s1", "small", ["g1"]), ("s2", "small", ["g1", "g2"]), ("x1", "long_exon", ["g3"]), ("x2", "long_exon", ["g3"])],
        "insert string, round string, genes array<string>",
    )
    found = {r["round"]: (r.molecules, r.reads) for r in gn.round_counts(mol, rounds).collect()}
    assert found == {"small": (2, 9), "long_exon": (2, 8)}
