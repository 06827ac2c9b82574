"""File scans, cycle splitting, directional UMI grouping and list filters on invented inputs."""

import gzip
import os
import tempfile

from pyspark.sql import functions as F

from picoseq.operators import catalogues as cat
from picoseq.operators import quantify as q
from picoseq.operators.reads import split_cycles
from picoseq.sources import files
from picoseq.sources.genome import genome_chunks


def test_read_samples_csv_by_name(spark):
    root = tempfile.mkdtemp(prefix="run-samples-")
    os.makedirs(f"{root}/RUN7")
    with open(f"{root}/RUN7/sheet.csv", "w") as fh:
        fh.write("extra,sample_id,index_seq,project_id\nx,S1,ACGTACGT,P1\ny,S2,,P1\n")
    rows = files.read_samples(spark, f"{root}/RUN7/sheet.csv").orderBy("row_no").collect()
    assert [(r.run_id, r.row_no, r.sample_id, r.index_seq, r.project_id) for r in rows] == [
        ("RUN7", 1, "S1", "ACGTACGT", "P1"), ("RUN7", 2, "S2", None, "P1")
    ]


def test_list_fastqs_labels_projects(spark):
    root = tempfile.mkdtemp(prefix="run-fastq-list-")
    for rel in ["RUN1/PRJ/S_S1_R1_001.fastq.gz", "RUN1/PRJ/S_S1_I1_001.fastq.gz", "RUN1/Undetermined_S0_R2_001.fastq.gz"]:
        os.makedirs(os.path.dirname(f"{root}/{rel}"), exist_ok=True)
        with gzip.open(f"{root}/{rel}", "wt") as fh:
            fh.write("@r1 1:N:0:A\nACGT\n+\nFFFF\n")
    got = sorted((r.run_id, r.project_id, r.mate) for r in files.list_fastqs(spark, root).collect())
    assert got == [("RUN1", "PRJ", "R1"), ("RUN1", "Undetermined", "R2")]


def test_fasta_and_whitelist_files(spark):
    root = tempfile.mkdtemp(prefix="run-fasta-")
    with open(f"{root}/g.fa", "w") as fh:
        fh.write(">chrA first\nacgtn\nACG\n>chrB\nTTTT\n\n")
    with open(f"{root}/wl.txt", "w") as fh:
        fh.write("ACGTACGTACGTACGT\n acgtacgtacgtacgt\t\n")
    chunks = sorted((r.chrom, r.offset, r.seq) for r in genome_chunks(files.read_fasta(spark, f"{root}/g.fa")).collect())
    assert chunks == [("chrA", 0, "ACGTN"), ("chrA", 5, "ACG"), ("chrB", 0, "TTTT")]
    assert files.read_whitelist(spark, f"{root}/wl.txt").count() == 2


def test_split_cycles_short_cluster(spark):
    df = spark.createDataFrame([(("A" * 8 + "C" * 8 + "G" * 16 + "T" * 5, "F" * 37),), (("ACGT", "FFFF"),)],
                               "cycles struct<seq:string,qual:string>")
    rows = split_cycles(df).collect()
    assert (rows[0].r1.seq, rows[0].i1.seq, rows[0].r2.seq, rows[0].r3.seq) == ("A" * 8, "C" * 8, "G" * 16, "T" * 5)
    assert (rows[1].r1.seq, rows[1].i1.seq, rows[1].r3.seq) == ("ACGT", "", "")


def test_directional_keeps_balanced_neighbours_apart(spark):
    mol = spark.createDataFrame(
        [("r", "s", "C", "I", "AAAACCCC", 10), ("r", "s", "C", "I", "AAAACCCG", 2),
         ("r", "s", "C", "I", "TTTTGGGG", 5), ("r", "s", "C", "I", "TTTTGGGA", 5)],
        "run_id string, sample_id string, cb string, insert string, umi string, reads long",
    )
    directional = q.umi_components(mol, method="directional").first()
    cluster = q.umi_components(mol, method="cluster").first()
    exact = q.umi_components(mol, method="exact").first()
    assert (directional.molecules, cluster.molecules, exact.molecules) == (3, 2, 4)


def test_filter_and_replace_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "id long, v string")
    assert sorted(r.id for r in cat.filter_features(df, "v", drop=["a"]).collect()) == [2, 3]
    assert sorted(r.id for r in cat.filter_features(df, "v", keep=["a"]).collect()) == [1]
    changed = spark.createDataFrame([(2, "z")], "id long, v string")
    got = sorted((r.id, r.v) for r in cat.replace_rows(df, changed, "id").collect())
    assert got == [(1, "a"), (2, "z"), (3, "b")]
    assert F is not None
