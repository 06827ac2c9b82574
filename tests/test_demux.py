"""Demultiplexing on invented sample tables and clusters."""

import pytest
from pyspark.sql import functions as F

from picoseq.operators import demux as dx

SAMPLES = "run_id string, row_no long, project_id string, sample_id string, index_seq string"
CLUSTERS = "run_id string, lane int, read_id string, i1 struct<seq:string,qual:string>"


def test_validation_and_sheet(spark):
    s = spark.createDataFrame(
        [("r1", 1, "P", "A", "ACGTACGT"), ("r1", 2, "P", "B", " ttttcccc"), ("r2", 1, None, "C", "GGGGAAAA")],
        SAMPLES,
    )
    report = {r.run_id: r for r in dx.validate_samples(s).collect()}
    assert report["r1"].valid and not report["r2"].valid and report["r2"].null_project == 1
    sheet = dx.sample_sheet(s).orderBy("line_no").collect()
    assert {r.run_id for r in sheet} == {"r1"} and len(sheet) == 21
    assert sheet[18].c5 == "index" and sheet[20].c5 == " ttttcccc" and sheet[0].c1 == ""
    with pytest.raises(ValueError):
        dx.assert_valid(dx.validate_samples(s))


def test_collisions_reject_run(spark):
    s = spark.createDataFrame(
        [("r1", 1, "P", "A", "ACGTACGT"), ("r1", 2, "P", "B", "ACGTACCA"), ("r1", 3, "P", "A", "ACGTACGT"),
         ("r2", 1, "P", "A", "ACGTACGT"), ("r2", 2, "P", "B", "TTTTACGT")],
        SAMPLES,
    )
    pairs = [(r.run_id, r.sample_a, r.sample_b, r.distance) for r in dx.index_collisions(s).collect()]
    assert pairs == [("r1", "A", "B", 2)]
    assert [r.run_id for r in dx.accepted_runs(s).collect()] == ["r2"]


def test_assignment_distances_and_conservation(spark):
    s = spark.createDataFrame([("r", 1, "P", "A", "ACGTACGT"), ("r", 2, "Q", "B", "TTTTGGGG")], SAMPLES)
    reads = [("ACGTACGT", "A", 0), ("ACGTACGA", "A", 1), ("ACGTACGN", "A", 1), ("ACGTAAAA", "Undetermined", None),
             ("TTTTGGGC", "B", 1), (None, "Undetermined", None)]
    c = spark.createDataFrame(
        [("r", 1, f"id{i}", (seq, "F" * 8) if seq else None) for i, (seq, _, _) in enumerate(reads)]
        # A cluster that was delivered twice.
        + [("r", 1, "id0", ("ACGTACGT", "FFFFFFFF"))],
        CLUSTERS,
    )
    out = {r.read_id: (r.sample_id, r.index_mismatches) for r in dx.demultiplex(c, s).collect()}
    assert out == {f"id{i}": (sid, d) for i, (_, sid, d) in enumerate(reads)}
    stats = dx.demux_stats(dx.demultiplex(c, s))
    assert abs(sum(r.share for r in stats.collect()) - 1) < 1e-9
    assert stats.agg(F.sum("clusters")).first()[0] == len(reads)


def test_two_allowed_mismatches(spark):
    s = spark.createDataFrame([("r", 1, "P", "A", "ACGTACGT"), ("r", 2, "Q", "B", "TTTTGGGG"), ("r", 3, "Q", "C", "ACGTTTTT")], SAMPLES)
    # Made-up index reads; the third is two substitutions from A and one from C.
    reads = ["ACGTACGT", "ACGTACNN", "ACGTTCTT", "TTTTGGAA", None, "GGGGGGCC"]
    c = spark.createDataFrame([("r", 1, f"id{i}", (seq, "F" * 8) if seq else None) for i, seq in enumerate(reads)], CLUSTERS)
    choice = {r.limit: r for r in dx.mismatch_choice(c.withColumn("i1_seq", F.col("i1.seq")), s).collect()}
    assert [(r.assigned, r.ambiguous, r.undetermined) for r in (choice[0], choice[1], choice[2])] == [(1, 0, 5), (2, 0, 4), (3, 1, 2)]
    assert [choice[n].accepted for n in range(3)] == [True, True, False]
    apart = s.filter("sample_id != 'C'")
    found = {r.read_id: (r.sample_id, r.index_mismatches) for r in dx.demultiplex(c, apart, mismatches=2).collect()}
    assert found["id1"] == ("A", 2) and found["id3"] == ("B", 2) and found["id5"] == ("Undetermined", None)
