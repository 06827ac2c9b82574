"""Spark session defaults and size-checked join helpers."""

from __future__ import annotations

import re

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a derived lookup table may have and still be broadcast.
# Above it the join falls back to a shuffled join, where adaptive execution
# splits skewed partitions of the large side.
BROADCAST_MAX_ROWS = 2_000_000


def local_session(app: str = "picoseq", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session with the settings this package is tuned for.

    On a cluster, build the session from the cluster's own configuration
    instead; every job here only needs adaptive execution switched on.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which every executor must reach.

    A cluster names it in ``spark.checkpoint.dir`` and Spark applies that
    setting itself. A local session without one keeps its checkpoints in a folder
    of its SQL warehouse; a cluster without one is refused, as its executors might
    not share that folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current is not None:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage.

    Used where a result is read several times, so that a lost executor costs a
    re-read of the checkpoint rather than a recomputation of the whole plan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def persisted_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Persist a derived lookup table and count it; the count is its size check."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    return df, df.count()


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    """Broadcast hint only when the size check passed; otherwise a shuffled join."""
    return F.broadcast(df) if small else df


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    ``df`` is always a derived lookup (sample indexes, barcode mappings, run
    flags) built from a cheap input, never from the large table it will be
    joined to. It is persisted and counted; a small table is returned with a
    broadcast hint and stays cached for the join, a larger one is returned
    without the hint, so Spark shuffles both sides and adaptive execution
    splits skewed partitions of the large side.
    """
    df, n = persisted_count(df)
    return broadcast_if(df, n <= max_rows)
