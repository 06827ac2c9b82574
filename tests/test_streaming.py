"""Streaming counts resume from their checkpoint without loss or double counting."""

import os
import tempfile

import pyarrow.parquet as pq

from picoseq.operators import demux as dx
from picoseq.streaming import clusters as st


def _write_parts(src, folder, parts):
    table = pq.read_table(src)
    n = table.num_rows
    bounds = [int(n * i / parts) for i in range(parts + 1)]
    for i in range(parts):
        # Each later part also repeats the last rows of the previous one.
        start = max(0, bounds[i] - 50)
        pq.write_table(table.slice(start, bounds[i + 1] - start), os.path.join(folder, f"seq_clusters-{i}.parquet"))


def test_resume_after_stop(spark, data_root):
    src_folder = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="run-stream-")
    incoming = os.path.join(work, "in")
    os.makedirs(incoming)
    _write_parts(os.path.join(src_folder, "seq_clusters.parquet"), work, 2)
    samples = spark.read.parquet(os.path.join(src_folder, "run_samples.parquet"))
    state = os.path.join(work, "state")
    os.rename(os.path.join(work, "seq_clusters-0.parquet"), os.path.join(incoming, "seq_clusters-0.parquet"))
    first = {(r.run_id, r.sample_id): r.clusters for r in st.run_demux_counts(spark, incoming, samples, state).collect()}
    os.rename(os.path.join(work, "seq_clusters-1.parquet"), os.path.join(incoming, "seq_clusters-1.parquet"))
    resumed = st.run_demux_counts(spark, incoming, samples, state)
    final = {(r.run_id, r.sample_id): (r.clusters, r.exact) for r in resumed.collect()}

    batch = dx.demux_stats(dx.demultiplex(spark.read.parquet(os.path.join(src_folder, "seq_clusters.parquet")), samples))
    want = {(r.run_id, r.sample_id): (r.clusters, r.exact) for r in batch.collect()}
    assert final == want
    assert sum(first.values()) < sum(v[0] for v in final.values())


def test_table_stored_as_a_folder(spark, data_root):
    src = os.path.join(data_root, "sf0.001", "seq_clusters.parquet")
    folder = tempfile.mkdtemp(prefix="run-stream-")
    os.makedirs(os.path.join(folder, "seq_clusters.parquet"))
    table = pq.read_table(src)
    for i, start in enumerate(range(0, table.num_rows, 1000)):
        pq.write_table(table.slice(start, 1000), os.path.join(folder, "seq_clusters.parquet", f"part-{i}.parquet"))
    stored, single = (st.run_barcode_counts(spark, f) for f in (folder, os.path.dirname(src)))
    assert single.count() > 0
    assert sorted(stored.collect()) == sorted(single.collect())


def test_new_files_of_a_stored_table(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    samples = spark.read.parquet(os.path.join(src, "run_samples.parquet"))
    folder = tempfile.mkdtemp(prefix="run-stream-")
    stored = os.path.join(folder, "seq_clusters.parquet")
    os.makedirs(stored)
    table = pq.read_table(os.path.join(src, "seq_clusters.parquet"))
    half = table.num_rows // 2
    counts = []
    for name, rows in (("part-0", table.slice(0, half)), ("part-1", table.slice(half - 50))):
        pq.write_table(rows, os.path.join(stored, f"{name}.parquet"))
        counts.append(sorted(st.run_demux_counts(spark, folder, samples, f"{folder}/state").collect()))
    assert counts[0] != counts[1] == sorted(st.run_demux_counts(spark, src, samples).collect())
