"""Sequence-level count matrices and the per-sample tables derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picoseq.operators import quantify as q
from picoseq.operators.barcodes import CORRECTED, EXACT
from picoseq.operators.demux import UNDETERMINED
from picoseq.plans import inputs
from picoseq.plans.sql_snippets import COUNTED_CTES
from picoseq.session import cut_lineage


def molecule_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Counted reads reduced to one row per (run, sample, cell, insert, UMI) with reads."""
    return inputs.counted_molecule_reads(
        inputs.assigned_reads(spark, folder), inputs.cb_mapping(spark, folder)
    )


def sequence_count_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Molecules (distinct UMIs) and reads per sample, cell and insert sequence."""
    return q.sequence_counts(molecule_reads(spark, folder))


SEQUENCE_COUNT_MATRIX_SQL = f"""
WITH {COUNTED_CTES}
SELECT run_id, sample_id, cb, insert, count(DISTINCT umi) AS umis, count(*) AS reads
FROM counted GROUP BY ALL
"""


def umi_components(spark: SparkSession, folder: str) -> DataFrame:
    """Reads, distinct UMIs and one-substitution UMI components per cell and insert."""
    return q.umi_components(cut_lineage(molecule_reads(spark, folder))).select(
        "run_id", "sample_id", "cb", "insert", "reads", "umis", "molecules"
    )


UMI_COMPONENTS_SQL = f"""
WITH RECURSIVE {COUNTED_CTES},
nodes AS (SELECT DISTINCT run_id, sample_id, cb, insert, umi FROM counted),
edges AS (
    SELECT a.run_id, a.sample_id, a.cb, a.insert, a.umi AS u, b.umi AS v
    FROM nodes a JOIN nodes b USING (run_id, sample_id, cb, insert)
    WHERE hamming(a.umi, b.umi) = 1
),
reach(run_id, sample_id, cb, insert, src, dst) AS (
    SELECT run_id, sample_id, cb, insert, umi, umi FROM nodes
    UNION
    SELECT r.run_id, r.sample_id, r.cb, r.insert, r.src, e.v
    FROM reach r JOIN edges e
      ON r.run_id = e.run_id AND r.sample_id = e.sample_id AND r.cb = e.cb
     AND r.insert = e.insert AND r.dst = e.u
),
comp AS (SELECT run_id, sample_id, cb, insert, src, min(dst) AS lbl FROM reach GROUP BY ALL),
mol AS (SELECT run_id, sample_id, cb, insert, count(DISTINCT lbl) AS molecules FROM comp GROUP BY ALL),
grp AS (
    SELECT run_id, sample_id, cb, insert, count(*) AS reads, count(DISTINCT umi) AS umis
    FROM counted GROUP BY ALL
)
SELECT g.run_id, g.sample_id, g.cb, g.insert, g.reads, g.umis, m.molecules
FROM grp g JOIN mol m USING (run_id, sample_id, cb, insert)
"""


def barcode_rank(spark: SparkSession, folder: str) -> DataFrame:
    """UMIs per cell barcode and their descending rank per sample."""
    return q.barcode_rank(sequence_count_matrix(spark, folder))


BARCODE_RANK_SQL = f"""
WITH {COUNTED_CTES},
sc AS (SELECT run_id, sample_id, cb, insert, count(DISTINCT umi) AS umis FROM counted GROUP BY ALL),
cell AS (SELECT run_id, sample_id, cb, sum(umis)::BIGINT AS umis FROM sc GROUP BY ALL)
SELECT run_id, sample_id, cb, umis,
       row_number() OVER (PARTITION BY run_id, sample_id ORDER BY umis DESC, cb) AS rank
FROM cell
"""


def top_sequences_per_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 inserts with most molecules in each sample, with their share."""
    return q.top_inserts(sequence_count_matrix(spark, folder), top=20)


TOP_SEQUENCES_PER_SAMPLE_SQL = f"""
WITH {COUNTED_CTES},
sc AS (SELECT run_id, sample_id, cb, insert, count(DISTINCT umi) AS umis FROM counted GROUP BY ALL),
per AS (SELECT run_id, sample_id, insert, sum(umis)::BIGINT AS molecules FROM sc GROUP BY ALL),
r AS (
    SELECT *, (row_number() OVER (PARTITION BY run_id, sample_id ORDER BY molecules DESC, insert))::INT AS rank,
           molecules / sum(molecules) OVER (PARTITION BY run_id, sample_id) AS share
    FROM per
)
SELECT run_id, sample_id, rank, insert, molecules, share FROM r WHERE rank <= 20
"""


def barcode_status_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Reads per barcode outcome per sample, undetermined clusters included."""
    # Counted by raw barcode first: the join sees a barcode once per sample, not once per read.
    per_barcode = (
        inputs.assigned_reads(spark, folder)
        .groupBy("run_id", "sample_id", "raw_cb", "bc_status")
        .agg(F.count(F.lit(1)).alias("reads"))
    )
    out = inputs.barcode_outcomes(per_barcode, inputs.cb_mapping(spark, folder))
    return out.groupBy("run_id", "sample_id", "status").agg(F.sum("reads").alias("reads"))


BARCODE_STATUS_STATS_SQL = f"""
WITH {COUNTED_CTES},
st AS (
    SELECT rd.run_id, rd.sample_id,
           CASE WHEN length(rd.bc) <> 24 THEN 'wrong_length'
                WHEN strpos(substr(rd.bc, 17, 8), 'N') > 0
                  OR substr(rd.bc, 17, 8) IN ('AAAAAAAA', 'CCCCCCCC', 'GGGGGGGG', 'TTTTTTTT') THEN 'bad_umi'
                ELSE m.status END AS status
    FROM rd LEFT JOIN cmap m ON length(rd.bc) = 24 AND substr(rd.bc, 1, 16) = m.raw_cb
)
SELECT run_id, sample_id, status, count(*) AS reads FROM st GROUP BY ALL
"""


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample: reads, valid-barcode share, saturation, called cells and medians."""
    # Read twice (per-sample totals and molecules): de-duplicated once.
    reads = cut_lineage(inputs.assigned_reads(spark, folder).filter(F.col("sample_id") != UNDETERMINED))
    mapping = inputs.cb_mapping(spark, folder)
    # Counted by raw barcode first: the join sees a barcode once per sample, not once per read.
    per_barcode = reads.groupBy("run_id", "sample_id", "raw_cb").agg(F.count(F.lit(1)).alias("n"))
    valid = F.when(F.col("cb_status").isin(EXACT, CORRECTED), F.col("n")).otherwise(0)
    per_sample = (
        per_barcode.join(mapping, F.col("raw_cb") == F.col("_raw"), "left")
        .groupBy("run_id", "sample_id")
        .agg(F.sum("n").alias("reads"), F.sum(valid).alias("_valid"))
    )
    seq = q.sequence_counts(inputs.counted_molecule_reads(reads, mapping))
    totals = seq.groupBy("run_id", "sample_id").agg(
        F.sum("reads").alias("counted_reads"), F.sum("umis").alias("molecules")
    )
    cells = q.called_cells(q.cell_totals(seq))
    cell_stats = cells.groupBy("run_id", "sample_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.median(F.col("umis").cast("double")).alias("median_umis"),
        F.median(F.col("features").cast("double")).alias("median_features"),
    )
    out = per_sample.join(totals, ["run_id", "sample_id"], "left").join(
        cell_stats, ["run_id", "sample_id"], "left"
    )
    counted = F.coalesce(F.col("counted_reads"), F.lit(0)).cast("long")
    molecules = F.coalesce(F.col("molecules"), F.lit(0)).cast("long")
    return out.select(
        "run_id",
        "sample_id",
        "reads",
        (F.col("_valid") / F.col("reads")).alias("valid_barcode_share"),
        counted.alias("counted_reads"),
        molecules.alias("molecules"),
        F.when(counted > 0, 1 - molecules / counted).alias("saturation"),
        F.coalesce(F.col("cells"), F.lit(0)).cast("long").alias("cells"),
        "median_umis",
        "median_features",
    )


RUN_SUMMARY_SQL = f"""
WITH {COUNTED_CTES},
smp AS (SELECT run_id, sample_id, count(*) AS reads FROM dm WHERE sample_id <> 'Undetermined' GROUP BY ALL),
vb AS (
    SELECT rd2.run_id, rd2.sample_id, count(*) AS n FROM rd2 JOIN cmap m ON rd2.raw_cb = m.raw_cb
    WHERE m.status IN ('exact', 'corrected') AND rd2.sample_id <> 'Undetermined' GROUP BY ALL
),
sc AS (SELECT run_id, sample_id, cb, insert, count(DISTINCT umi) AS umis, count(*) AS reads FROM counted GROUP BY ALL),
cell AS (SELECT run_id, sample_id, cb, sum(umis) AS umis, count(*) AS features FROM sc GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, sample_id ORDER BY umis DESC) AS r,
           count(*) OVER (PARTITION BY run_id, sample_id) AS nb
    FROM cell
),
thr AS (SELECT run_id, sample_id, umis AS m FROM ranked WHERE r = ceil(0.01 * least(3000, nb))),
called AS (SELECT c.* FROM cell c JOIN thr t USING (run_id, sample_id) WHERE c.umis >= t.m / 10.0),
cs AS (
    SELECT run_id, sample_id, count(*) AS cells, median(umis::DOUBLE) AS mu, median(features::DOUBLE) AS mf
    FROM called GROUP BY ALL
),
tot AS (SELECT run_id, sample_id, sum(reads) AS cr, sum(umis) AS mol FROM sc GROUP BY ALL)
SELECT s.run_id, s.sample_id, s.reads, coalesce(vb.n, 0) / s.reads AS valid_barcode_share,
       coalesce(tot.cr, 0)::BIGINT AS counted_reads, coalesce(tot.mol, 0)::BIGINT AS molecules,
       CASE WHEN coalesce(tot.cr, 0) > 0 THEN 1 - tot.mol / tot.cr END AS saturation,
       coalesce(cs.cells, 0)::BIGINT AS cells, cs.mu AS median_umis, cs.mf AS median_features
FROM smp s LEFT JOIN vb USING (run_id, sample_id) LEFT JOIN tot USING (run_id, sample_id)
LEFT JOIN cs USING (run_id, sample_id)
"""


def saturation_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Molecules to expect per sample had only 10%, 20%, ... 100% of its reads been sequenced."""
    return q.saturation_curve(molecule_reads(spark, folder))


SATURATION_CURVE_SQL = f"""
WITH {COUNTED_CTES},
mol AS (SELECT run_id, sample_id, count(*) AS r FROM counted GROUP BY run_id, sample_id, cb, insert, umi)
SELECT run_id, sample_id, percent::INT AS percent, sum(r) * percent / 100.0 AS reads,
       sum(1 - pow(1 - percent / 100.0, r)) AS molecules
FROM mol, (SELECT unnest(range(10, 101, 10)) AS percent) GROUP BY run_id, sample_id, percent
"""


def remove_hopped_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample: reads and molecules before and after removing those that hopped in from another sample."""
    return q.hopping_report(q.mark_hopped(molecule_reads(spark, folder)))


REMOVE_HOPPED_READS_SQL = f"""
WITH {COUNTED_CTES},
mol AS (SELECT run_id, sample_id, cb, insert, umi, count(*) AS r FROM counted GROUP BY ALL),
tot AS (SELECT run_id, cb, insert, umi, sum(r) AS t FROM mol GROUP BY ALL)
SELECT run_id, sample_id, sum(r)::BIGINT AS reads, count(*) AS molecules,
       coalesce(sum(r) FILTER (WHERE 5 * r >= 4 * t), 0)::BIGINT AS kept_reads,
       count(*) FILTER (WHERE 5 * r >= 4 * t) AS kept_molecules
FROM mol JOIN tot USING (run_id, cb, insert, umi) GROUP BY run_id, sample_id
"""


def write_unhopped_counts(spark: SparkSession, folder: str, out: str) -> None:
    """Write the sequence count matrix without hopped reads, partitioned by run and sample."""
    kept = q.mark_hopped(molecule_reads(spark, folder)).filter(~F.col("hopped"))
    q.sequence_counts(kept).write.mode("overwrite").partitionBy("run_id", "sample_id").parquet(out)


def sparse_matrix_export(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence-by-cell molecule counts as per-sample sparse triplets."""
    trip, _, _ = q.sparse_triplets(sequence_count_matrix(spark, folder))
    return trip


SPARSE_MATRIX_EXPORT_SQL = f"""
WITH {COUNTED_CTES},
sc AS (SELECT run_id, sample_id, cb, insert, count(DISTINCT umi) AS umis FROM counted GROUP BY ALL)
SELECT run_id, sample_id,
       dense_rank() OVER (PARTITION BY run_id, sample_id ORDER BY insert)::BIGINT AS feature_no,
       dense_rank() OVER (PARTITION BY run_id, sample_id ORDER BY cb)::BIGINT AS barcode_no,
       umis::BIGINT AS umis
FROM sc
"""


def write_sparse_matrices(spark: SparkSession, folder: str, out: str) -> None:
    """Write per-sample triplet files and the feature and barcode lists under ``out``."""
    from picoseq.sinks.files import write_sparse_matrix

    write_sparse_matrix(*q.sparse_triplets(sequence_count_matrix(spark, folder)), out)


def write_sequence_counts(spark: SparkSession, folder: str, out: str) -> None:
    """Write the sequence count matrix partitioned by run and sample."""
    sequence_count_matrix(spark, folder).write.mode("overwrite").partitionBy(
        "run_id", "sample_id"
    ).parquet(out)
