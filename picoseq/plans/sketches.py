"""Fast screening jobs built on mergeable sketches (HyperLogLog++, quantile summaries).

Each sketch is built map-side per partition and merged after the shuffle, so
a hot key (one cell, one miRNA) costs one sketch, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picoseq.functions.dna import MIN_INSERT, trimmed_insert_len
from picoseq.operators.demux import distinct_clusters
from picoseq.plans import inputs
from picoseq.plans.sql_snippets import insert_len_sql, insert_sql

# Registers of a full distinct-count sketch, as a power of two. Its relative standard
# deviation is 0.8%, which keeps at least 95% of estimates within 5% and all of them
# well within 15%.
UMI_SKETCH_BITS = 14
# Rank accuracy of the quantile summary (relative error 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def umi_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """A mergeable ``sketch`` of the distinct (UMI, cDNA read) pairs of each run and raw cell barcode.

    Most raw barcodes are read errors with a few reads. A sketch lists its pairs while
    they are few, so only barcodes with many take its full size. Repeated deliveries of
    a read carry the same pair, so they need no de-duplication before a distinct count.
    """
    bc = F.concat(F.col("r1.seq"), F.col("r2.seq"))
    reads = inputs.clusters(spark, folder).filter(F.length(bc) == 24).select(
        "run_id", bc.substr(1, 16).alias("raw_cb"), F.xxhash64(bc.substr(17, 8), "r3.seq").alias("_mol")
    )
    return reads.groupBy("run_id", "raw_cb").agg(F.hll_sketch_agg("_mol", UMI_SKETCH_BITS).alias("sketch"))


def approx_distinct_umis_per_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct (UMI, cDNA read) pairs per run and raw cell barcode."""
    return umi_sketches(spark, folder).select(
        "run_id", "raw_cb", F.hll_sketch_estimate("sketch").alias("molecules_est")
    )


EXACT_DISTINCT_UMIS_PER_CELL_SQL = """
WITH c AS (SELECT DISTINCT ON (read_id) run_id, r1.seq || r2.seq AS bc, r3.seq AS r3 FROM seq_clusters)
SELECT run_id, substr(bc, 1, 16) AS raw_cb, count(DISTINCT (substr(bc, 17, 8), r3)) AS molecules_est
FROM c WHERE length(bc) = 24 GROUP BY 1, 2
"""


def approx_insert_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of trimmed insert length per run."""
    reads = distinct_clusters(
        inputs.clusters(spark, folder).select("run_id", "read_id", F.col("r3.seq").alias("r3_seq")),
        ["run_id", "r3_seq"],
    ).select("run_id", trimmed_insert_len("r3_seq").alias("n"))
    q = F.percentile_approx("n", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return reads.groupBy("run_id").agg(q.alias("_q")).select(
        "run_id",
        F.col("_q")[0].cast("int").alias("p10"),
        F.col("_q")[1].cast("int").alias("p50"),
        F.col("_q")[2].cast("int").alias("p90"),
    )


EXACT_INSERT_LENGTH_QUANTILES_SQL = f"""
WITH c AS (SELECT DISTINCT ON (read_id) run_id, r3.seq AS s FROM seq_clusters)
SELECT run_id, quantile_disc({insert_len_sql('s')}, 0.1)::INT AS p10,
       quantile_disc({insert_len_sql('s')}, 0.5)::INT AS p50,
       quantile_disc({insert_len_sql('s')}, 0.9)::INT AS p90
FROM c GROUP BY run_id
"""

# Inserts at or above this share of a run's reads are reported; every insert
# of 1% or more is above it and none below 0.5% can be.
HEAVY_SHARE = 0.0075
# Inserts that a run's sketch keeps counts of. Counts are exact while a run has
# fewer, and otherwise too high by less than 0.05% of the run's reads.
TRACKED_INSERTS = 10_000


def approx_top_sequences(spark: SparkSession, folder: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Heavy-hitter inserts per run (share of reads at or above ``share``) with estimated read counts.

    Every partition counts in a frequent-items sketch of fixed size, and only
    the sketches are shuffled and merged.
    """
    reads = distinct_clusters(
        inputs.clusters(spark, folder).select("run_id", "read_id", F.col("r3.seq").alias("r3_seq")),
        ["run_id", "r3_seq"],
    )
    n = trimmed_insert_len("r3_seq")
    ins = reads.select("run_id", n.alias("n"), F.expr("substr(r3_seq, 5)").alias("_cdna")).filter(
        F.col("n") >= MIN_INSERT
    ).select("run_id", F.expr("substr(_cdna, 1, n)").alias("insert"))
    # At most 1 / share inserts can reach the share.
    top = F.expr(f"approx_top_k(insert, {int(1 / share) + 1}, {TRACKED_INSERTS})")
    per = ins.groupBy("run_id").agg(top.alias("_top"), F.count(F.lit(1)).alias("_total"))
    found = per.select("run_id", "_total", F.inline("_top").alias("insert", "reads_est"))
    return found.filter(F.col("reads_est") >= F.lit(share) * F.col("_total")).select("run_id", "insert", "reads_est")


APPROX_TOP_SEQUENCES_SQL = f"""
WITH c AS (SELECT DISTINCT ON (read_id) run_id, r3.seq AS s FROM seq_clusters),
i AS (SELECT run_id, {insert_sql('s')} AS insert FROM c WHERE {insert_len_sql('s')} >= 15),
p AS (SELECT run_id, insert, count(*) AS reads_est FROM i GROUP BY 1, 2),
t AS (SELECT run_id, count(*) AS total FROM i GROUP BY 1)
SELECT p.run_id, p.insert, p.reads_est FROM p JOIN t USING (run_id)
WHERE p.reads_est >= 0.0075 * t.total
"""
