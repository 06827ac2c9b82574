"""The three run modes write all their outputs, and the reports read back."""

import os
import tempfile

from picoseq.plans import modes, reports


def test_complete_and_fastq_modes_write_outputs(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="run-modes-")
    paths = modes.run(spark, folder, f"{out}/complete", mode="complete", fastq=True)
    for key in ["sequence_counts", "sequence_matrix", "gene_counts", "reports"]:
        assert os.path.isdir(paths[key])
    assert spark.read.parquet(paths["gene_counts"]).count() > 0
    assert spark.read.parquet(paths["demux"]["assignment"]).count() > 0
    assert spark.read.text(paths["demux"]["fastq"]).count() > 0
    assert spark.read.csv(paths["annotation"]["biotypes"], header=True).count() > 0
    gathered = reports.read_reports(spark, paths["reports"])
    kinds = {r.kind for r in gathered.select("kind").distinct().collect()}
    assert kinds == {"summary", "umi_per_cell", "barcodes", "features"}
    assert gathered.filter("sample_id = 'Undetermined'").count() > 0

    fq_paths = modes.run(spark, folder, f"{out}/fastq", mode="fastq")
    assert spark.read.parquet(fq_paths["gene_counts"]).count() > 0
