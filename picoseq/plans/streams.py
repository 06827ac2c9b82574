"""Streaming jobs over the cluster table: running demultiplexing and barcode counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from picoseq.plans import inputs
from picoseq.plans.sql_snippets import DEMUX_CTES
from picoseq.streaming import clusters as st


def streaming_demultiplex(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Running per-sample cluster counts of a cluster stream, each read id counted once.

    Calls with the same ``state`` folder continue one another.
    """
    return st.run_demux_counts(spark, folder, inputs.samples(spark, folder), state).select(
        "run_id", "sample_id", "clusters", "exact"
    )


STREAMING_DEMULTIPLEX_SQL = f"""
WITH {DEMUX_CTES}
SELECT run_id, sample_id, count(*) AS clusters, count(*) FILTER (WHERE index_mismatches = 0) AS exact
FROM dm GROUP BY 1, 2
"""


def streaming_barcode_counts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Running reads per run and raw cell barcode of a cluster stream.

    Calls with the same ``state`` folder continue one another.
    """
    return st.run_barcode_counts(spark, folder, state).select("run_id", "raw_cb", "reads")


STREAMING_BARCODE_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT ON (read_id) run_id, r1.seq || r2.seq AS bc FROM seq_clusters)
SELECT run_id, substr(bc, 1, 16) AS raw_cb, count(*) AS reads FROM c WHERE length(bc) = 24 GROUP BY 1, 2
"""
