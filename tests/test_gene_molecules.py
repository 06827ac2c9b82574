"""Molecules of genes: UMI collapse, sharing, names beside ids, and long lists. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from picoseq.functions.dna import trimmed_insert_len
from picoseq.operators import genes as gn
from picoseq.operators.catalogues import mirgenedb_genes, original_accession

SCHEMA = "run_id string, sample_id string, cb string, insert string, umi string, reads long, genes array<string>"


def molecules(spark, rows):
    return spark.createDataFrame([("r", "s", "c", *row) for row in rows], SCHEMA)


def test_umis_one_substitution_apart_are_one_molecule_of_a_gene(spark):
    mg = molecules(spark, [
        ("i1", "ACGTACGT", 5, ["g1"]), ("i2", "ACGTACGA", 1, ["g1"]), ("i1", "TTTTACGT", 2, ["g1"]),
        ("i3", "GGGGGGGT", 4, ["g1", "g2"]), ("i4", "GGGGGGGA", 1, ["g1", "g2"]),
    ])
    single = gn.single_gene_counts(mg)
    assert [(r.gene_id, r.umis, r.reads) for r in single.collect()] == [("g1", 2, 8)]
    classes = gn.multi_gene_classes(mg)
    assert [(r.genes, r.molecules) for r in classes.collect()] == [(["g1", "g2"], 1)]
    shares = {"Uniform": (2.5, 0.5), "PropUnique": (3.0, 0.0), "Rescue": (2 + 2.5 / 3, 0.5 / 3)}
    for method, expected in shares.items():
        out = {r.gene_id: r.umis for r in gn.distribute(single, classes, method).collect()}
        assert (out["g1"], out.get("g2", 0.0)) == pytest.approx(expected)
    out = {r.gene_id: r.umis for r in gn.distribute(single, classes, "EM").collect()}
    assert out["g1"] > 2.9 and sum(out.values()) == pytest.approx(3)


def test_a_umi_keeps_the_genes_that_all_its_inserts_share(spark):
    mg = molecules(spark, [(f"i{i}", "ACGTTGCA", 1, ["a", "b", f"x{i}"]) for i in range(40)])
    assert [(r.genes, r.molecules) for r in gn.multi_gene_classes(mg).collect()] == [(["a", "b"], 1)]


def test_gene_names_stand_beside_their_ids_and_strands_must_agree(spark):
    placed = spark.createDataFrame(
        [("i", "chr1", 10, 30, "+")], "insert string, chrom string, start int, end int, strand string"
    )
    rows = [("g1", "zeta", "+"), ("g2", "alpha", "+"), ("g2", "alpha", "+"), ("g3", None, "+"), ("g4", "other", "-")]
    genes = spark.createDataFrame(
        [(i, n, "miRNA", "chr1", 5, 40, s) for i, n, s in rows],
        "gene_id string, gene_name string, gene_biotype string, chrom string, start int, end int, strand string",
    )
    row = gn.insert_genes(placed, genes).first()
    assert (row.genes, row.gene_names) == (["g1", "g2", "g3"], ["zeta", "alpha", ""])


def test_long_reads_are_trimmed_whole(spark):
    long = "ACGT" + "CG" * 600_000 + "A" * 8
    assert spark.createDataFrame([(long,)], "r string").select(trimmed_insert_len("r")).first()[0] == 1_200_000


def test_copies_of_a_mature_mirna_share_its_accession(spark):
    names = spark.createDataFrame([("MIMAT0000062",), ("MIMAT0000062.2",)], "a string")
    assert names.select(original_accession(F.col("a"))).distinct().count() == 1


def test_long_alias_lists_keep_the_file_order(spark):
    aliases = ",".join(f"MI{i}" for i in range(1500))
    lines = [(1, "pre_miRNA", "A_pre", aliases), (2, "pre_miRNA", "B_pre", "MI7")]
    from picoseq.sources.annotation import parse_gff3

    raw = parse_gff3(spark.createDataFrame(
        [("mirgenedb", n, f"chr1\tx\t{t}\t1\t9\t.\t+\t.\tID={i};Alias={a}") for n, t, i, a in lines],
        "catalog string, line_no long, text string",
    ))
    out = mirgenedb_genes(raw).orderBy("line_no", "position").select("gene_id").toPandas().gene_id.tolist()
    assert out == [f"MI{i}" for i in range(1500)] + ["MI7.1"]
