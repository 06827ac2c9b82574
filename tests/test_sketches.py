"""Sketch-based screening jobs stay within their stated error against exact answers."""

import os
import random
import tempfile

from picoseq.plans import sketches
from tests.compare import duckdb_frame


def test_distinct_umis_within_tolerance(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {(r.run_id, r.raw_cb): r.molecules_est for r in sketches.approx_distinct_umis_per_cell(spark, folder).collect()}
    exact = duckdb_frame(sketches.EXACT_DISTINCT_UMIS_PER_CELL_SQL, folder)
    want = {(r.run_id, r.raw_cb): r.molecules_est for r in exact.itertuples()}
    assert set(got) == set(want)
    errors = [abs(got[k] - v) / v for k, v in want.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_sketches_of_rare_barcodes_are_small(spark):
    rng = random.Random(2)
    read = lambda n: ("".join(rng.choices("ACGT", k=n)), "F" * n)
    rows = [(f"q{i}", "run", read(8), read(16), read(30)) for i in range(500)]
    struct = "struct<seq: string, qual: string>"
    folder = tempfile.mkdtemp(prefix="run-sketch-")
    made = spark.createDataFrame(rows, f"read_id string, run_id string, r1 {struct}, r2 {struct}, r3 {struct}")
    made.write.parquet(f"{folder}/seq_clusters.parquet")
    assert max(len(r.sketch) for r in sketches.umi_sketches(spark, folder).collect()) < 100
    assert {r.molecules_est for r in sketches.approx_distinct_umis_per_cell(spark, folder).collect()} == {1}


def test_quantiles_within_one_percent_of_rank(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = sketches.approx_insert_length_quantiles(spark, folder).collect()
    lengths = duckdb_frame(
        "WITH c AS (SELECT DISTINCT ON (read_id) run_id, r3.seq AS s FROM seq_clusters) "
        f"SELECT run_id, {sketches.insert_len_sql('s')} AS n FROM c",
        folder,
    )
    for r in got:
        ns = sorted(lengths[lengths.run_id == r.run_id].n)
        total = len(ns)
        for p, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            lo = sum(x < v for x in ns)
            hi = sum(x <= v for x in ns)
            target = p * total
            assert lo - 0.01 * total <= target <= hi + 0.01 * total


def test_heavy_hitters_cover_one_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {(r.run_id, r.insert): r.reads_est for r in sketches.approx_top_sequences(spark, folder).collect()}
    exact = duckdb_frame(
        "WITH c AS (SELECT DISTINCT ON (read_id) run_id, r3.seq AS s FROM seq_clusters), "
        f"i AS (SELECT run_id, {sketches.insert_sql('s')} AS insert FROM c WHERE {sketches.insert_len_sql('s')} >= 15) "
        "SELECT run_id, insert, count(*) AS n, sum(count(*)) OVER (PARTITION BY run_id) AS total FROM i GROUP BY 1, 2",
        folder,
    )
    for r in exact.itertuples():
        share = r.n / r.total
        if share >= 0.01:
            assert (r.run_id, r.insert) in got
        if (r.run_id, r.insert) in got:
            assert share >= 0.005 and abs(got[(r.run_id, r.insert)] - r.n) <= 0.005 * r.total
