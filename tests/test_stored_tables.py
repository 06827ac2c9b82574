"""Tables that are replaced as a whole, the FASTQ manifest, kept results and cell buckets. All rows are made up."""

import datetime as dt
import re
import uuid

import pytest

from picoseq.plans import genes
from picoseq.session import ensure_checkpoint_dir
from picoseq.sinks import versions
from picoseq.sources.fastq import update_manifest


@pytest.fixture
def folder(spark):
    return f"{ensure_checkpoint_dir(spark)}/test-{uuid.uuid4().hex}"


def listing(spark, *files):
    rows = [(f"demux/run1/{path}_001.fastq.gz", size, dt.datetime(2025, 1, day)) for path, size, day in files]
    return spark.createDataFrame(rows, "path string, bytes long, modified_at timestamp")


def test_manifest_is_the_same_in_either_order(spark, folder):
    first = listing(spark, ("P/A_S1_R1", 10, 1), ("P/A_S1_R2", 11, 1), ("P/A_S1_I1", 5, 1), ("X_S0_R3", None, 2))
    second = listing(spark, ("P/A_S1_R1", 20, 3), ("P/A_S1_R2", 12, 1), ("X_S0_R3", 7, 1), ("P/B_S2_R1", 1, 4))
    tables = []
    for name, order in (("a", [first, second]), ("b", [second, first]), ("c", [first, second, first, second])):
        for part in order:
            table = update_manifest(part, f"{folder}/{name}")
        tables.append(sorted((r.path, r.project_id, r.mate, r.bytes, r.modified_at.day) for r in table.collect()))
    assert tables[0] == tables[1] == tables[2]
    assert [(r[0][11:-16], *r[1:]) for r in tables[0]] == [
        ("P/A_S1", "P", "R1", 20, 3), ("P/A_S1", "P", "R2", 12, 1), ("P/B_S2", "P", "R1", 1, 4),
        ("X_S0", "Undetermined", "R3", None, 2),
    ]


def test_stopped_update_leaves_the_old_table(spark, folder):
    update_manifest(listing(spark, ("P/A_S1_R1", 10, 1)), folder)
    # A writer that stopped half-way has left files, but no mark of completion.
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}/version-000000002")
    assert versions.newest(spark, folder).first().bytes == 10
    update_manifest(listing(spark, ("P/A_S1_R1", 30, 2)), folder)
    assert versions.newest(spark, folder).first().bytes == 30
    assert list(versions.version_folders(spark, folder).values()) == [True, False, True]


def test_results_are_kept_until_their_input_changes(spark, folder):
    spark.range(3).write.parquet(f"{folder}/in")
    built = []

    def total():
        source = spark.read.parquet(f"{folder}/in")
        return versions.kept("total", source, lambda: built.append(1) or source.groupBy().sum("id")).first()[0]

    assert (total(), total(), len(built)) == (3, 3, 1)
    spark.range(10, 12).write.mode("append").parquet(f"{folder}/in")
    assert (total(), total(), len(built)) == (24, 24, 2)


def test_one_cell_opens_one_bucket(spark, folder):
    reads = spark.range(2000).selectExpr("'r' run_id", "'s' || id % 2 sample_id", "'cell' || id % 50 cb", "id || '' read_id")
    table = f"cells_{uuid.uuid4().hex}"
    genes.write_cells(reads, table, f"{folder}/cells", buckets=16)
    one = spark.table(table).filter("cb = 'cell7'")
    assert one.count() == 40
    # Plans name the buckets only where scans keep them apart.
    setting = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
    spark.conf.set(setting, "false")
    try:
        plan = spark.table(table).filter("cb = 'cell7'")._jdf.queryExecution().toString()
    finally:
        spark.conf.unset(setting)
    assert re.search(r"SelectedBucketsCount: 1 out of 16", plan)
