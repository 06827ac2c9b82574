"""What whole jobs write and when they fail, on small tables made up for the test."""

import pytest

from picoseq.plans import  reports


def read_of(seq):
    return (seq, "F" * len(seq))


CLUSTERS = (
    "run_id string, lane int, read_id string, r1 struct<seq: string, qual: string>, i1 struct<seq: string, qual: string>, "
    "r2 struct<seq: string, qual: string>, r3 struct<seq: string, qual: string>"
)
SAMPLES = (
    "run_id string, row_no long, project_id string, sample_id string, index_seq string, index_name string, description string"
)


def write_tables(spark, folder, index="ACGTACGT"):
    rows = [
        ("R1", 1, f"q{i}", read_of("A" * 8), read_of(own), read_of("C" * 16), read_of("G" * 40))
        for i, own in enumerate(["ACGTACGT", "ACGTACGA", "TTTTTTTT"])
    ]
    spark.createDataFrame(rows, CLUSTERS).write.parquet(f"{folder}/seq_clusters.parquet")
    sheet = [("R1", 1, "P 1", "S1", "ACGTACGT", "x", None), ("R2", 1, "P2", "S2", index, "x", None)]
    spark.createDataFrame(sheet, SAMPLES).write.parquet(f"{folder}/run_samples.parquet")


def test_reports_become_one_table(spark, tmp_path):
    lines = [
        ("reports/R1/S_1_Summary.csv", 1, "Reads, all,12\r"), ("reports/R1/S_1_Summary.csv", 2, ""),
        ("reports/R1/S_1_Features.stats", 1, "    noFeature     7"), ("reports/R1/S_1_UMIperCellSorted.txt", 1, "9"),
        ("reports/R1/S_1_Log.final.out", 1, "x 1"),
    ]
    spark.createDataFrame(lines, "path string, line_no long, text string").write.parquet(f"{tmp_path}/report_lines.parquet")
    out = {(r.run_id, r.sample_id, r.kind, r.name, r.value) for r in reports.gather_reports(spark, str(tmp_path)).collect()}
    assert out == {
        ("R1", "S_1", "summary", "Reads, all", "12"), ("R1", "S_1", "features", "noFeature", "7"),
        ("R1", "S_1", "umi_per_cell", None, "9"),
    }
