"""Running counts over clusters read as a stream.

Clusters arrive as Parquet files in a folder. Each read id counts once,
however often or late it arrives: repeated ids are dropped against the
streaming state, which is checkpointed with the query's progress, so a
stopped query resumes without loss or double counting. Each micro-batch
writes only the counts that it changed, to a folder of its own that a repeated
batch replaces. Counts never fall, so the greatest one of a key is its latest.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picoseq.operators.demux import UNDETERMINED, index_lookup
from picoseq.session import ensure_checkpoint_dir

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def cluster_stream(
    spark: SparkSession, folder: str, name: str = "seq_clusters", max_files: int | None = None
) -> DataFrame:
    """The cluster table of ``folder`` read as a stream: all files ``name*.parquet`` and those in folders so named."""
    files = f"{folder.rstrip('/')}/{name}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(files).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(files)


def unique_reads(stream: DataFrame) -> DataFrame:
    """Drop read ids already seen in this or an earlier micro-batch."""
    return stream.dropDuplicates(["read_id"])


def demux_counts(stream: DataFrame, samples: DataFrame) -> DataFrame:
    """Per run and sample: distinct clusters and exact index matches, from a cluster stream.

    The index lookup is a static, size-checked table joined to the stream;
    clusters of rejected runs are dropped.
    """
    runs, lookup = index_lookup(samples)
    reads = unique_reads(stream.select("run_id", "read_id", F.col("i1.seq").alias("i1_seq")))
    kept = reads.join(runs, "run_id", "left_semi")
    hit = kept.join(lookup, (F.col("run_id") == F.col("_run")) & (F.col("i1_seq") == F.col("_key")), "left")
    return hit.groupBy("run_id", F.coalesce(F.col("_sample"), F.lit(UNDETERMINED)).alias("sample_id")).agg(
        F.count(F.lit(1)).alias("clusters"), F.count_if(F.col("_dist") == 0).alias("exact")
    )


def barcode_counts(stream: DataFrame) -> DataFrame:
    """Per run and raw cell barcode: distinct reads with a 24-base barcode read."""
    bc = F.concat(F.col("r1.seq"), F.col("r2.seq"))
    reads = unique_reads(stream.select("run_id", "read_id", bc.alias("bc")))
    return reads.filter(F.length("bc") == 24).groupBy(
        "run_id", F.col("bc").substr(1, 16).alias("raw_cb")
    ).agg(F.count(F.lit(1)).alias("reads"))


def run_to_table(
    aggregate: DataFrame, out: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
):
    """Start the aggregate in update mode, adding the changed counts of each micro-batch to ``out``.

    With ``available_now`` the query processes what is there and stops; run it
    again with the same ``checkpoint`` to resume.
    """
    spark = aggregate.sparkSession
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) in (None, ""):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = aggregate.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "30 seconds")
    return writer.start()


def latest(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The running counts that ``run_to_table`` has written to ``out`` so far."""
    changes = spark.read.parquet(out).drop("batch")
    return changes.groupBy(*keys).agg(*(F.max(c).alias(c) for c in changes.columns if c not in keys))


def _process(aggregate: DataFrame, keys: list[str], state: str | None) -> DataFrame:
    spark = aggregate.sparkSession
    state = (state or f"{ensure_checkpoint_dir(spark)}/stream-{uuid.uuid4().hex}").rstrip("/")
    run_to_table(aggregate, f"{state}/counts", f"{state}/progress").awaitTermination()
    return latest(spark, f"{state}/counts", keys)


def run_demux_counts(spark: SparkSession, folder: str, samples: DataFrame, state: str | None = None) -> DataFrame:
    """Process every cluster file that is new and return the running per-sample counts.

    ``state`` is the folder that keeps progress and counts; a later call with the
    same one goes on where this one stopped. Without it the stream starts anew.
    """
    return _process(demux_counts(cluster_stream(spark, folder), samples), ["run_id", "sample_id"], state)


def run_barcode_counts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Process every cluster file that is new and return reads per run and raw barcode (``state`` as above)."""
    return _process(barcode_counts(cluster_stream(spark, folder)), ["run_id", "raw_cb"], state)
