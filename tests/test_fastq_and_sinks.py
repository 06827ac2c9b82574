"""FASTQ records and pairing on invented files, and writers read back through their scans."""

import gzip
import os
import tempfile

from pyspark.sql import functions as F
from picoseq.sources import fastq as fq

LINES = "path string, line_no long, text string"


def _file(path, records, truncate=False):
    rows = []
    for i, (rid, seq, qual) in enumerate(records):
        rows += [f"@{rid} 1:N:0:ACGT", seq, "+", qual]
    if truncate:
        rows += [f"@{records[-1][0]}x 1:N:0:ACGT", "ACGT"]
    return [(path, i + 1, t) for i, t in enumerate(rows)]


def test_pairing_with_quality_at_sign_truncation_and_missing_mate(spark):
    # Made-up FASTQ content: qualities starting with '@', a truncated last record,
    # and an R3 file missing one record so the mates fall out of step.
    base = "fastq/RUN1/PROJ/Smp_S1_{m}_001.fastq.gz"
    recs = [("r1", "ACGTACGT", "@@@@FFFF"), ("r2", "CCCCAAAA", "FFFFFFFF"), ("r3", "GGGGTTTT", "@FF@FFFF")]
    rows = _file(base.format(m="R1"), recs, truncate=True)
    rows += _file(base.format(m="R2"), recs)
    rows += _file(base.format(m="R3"), [recs[0], recs[2]])
    rows += _file("fastq/RUN1/Undetermined_S0_R1_001.fastq.gz", recs[:1])
    df = spark.createDataFrame(rows, LINES)
    records = fq.fastq_records(df)
    paired = fq.pair_mates(records).collect()
    assert sorted((r.read_id, r.sample_id, r.project_id, r.run_id) for r in paired) == [
        ("r1", "Smp", "PROJ", "RUN1"), ("r3", "Smp", "PROJ", "RUN1")
    ]
    assert [r.r1_qual for r in paired if r.read_id == "r1"] == ["@@@@FFFF"]
    report = {r.path.split("/")[-1]: r for r in fq.record_report(records).collect()}
    assert report["Smp_S1_R1_001.fastq.gz"].truncated == 1
    assert report["Smp_S1_R3_001.fastq.gz"].out_of_step == 1


def test_manifest_upsert_newest_wins(spark):
    rows = [
        ("demux/R/P/S_S1_R1_001.fastq.gz", 10, "2025-01-01 00:00:00"),
        ("demux/R/P/S_S1_R1_001.fastq.gz", 12, "2025-02-01 00:00:00"),
        ("demux/R/Undetermined_S0_R2_001.fastq.gz", None, "2025-01-01 00:00:00"),
        ("demux/R/P/S_S1_I1_001.fastq.gz", 5, "2025-01-01 00:00:00"),
        ("demux/R/P/S_S1_R3_001.fastq.gz.md5", 5, "2025-01-01 00:00:00"),
    ]
    listing = spark.createDataFrame(rows, "path string, bytes long, modified_at string").withColumn(
        "modified_at", F.to_timestamp("modified_at")
    )
    got = {r.path: (r.run_id, r.project_id, r.mate, r.bytes) for r in fq.latest_files(listing).collect()}
    assert got == {
        "demux/R/P/S_S1_R1_001.fastq.gz": ("R", "P", "R1", 12),
        "demux/R/Undetermined_S0_R2_001.fastq.gz": ("R", "Undetermined", "R2", None),
    }
