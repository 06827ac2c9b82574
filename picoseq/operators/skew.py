"""Joins that spread frequent keys over many tasks.

A shuffled join sends all rows of a key to one task, and adaptive execution splits them
only where both sides come straight from a shuffle. Here the few frequent keys are found
first. Their rows are dealt to several salts, and what they are joined to is repeated for
each salt.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys with at least this share of the rows are spread; there are at most its inverse.
FREQUENT_SHARE = 0.001
TRACKED_KEYS = 10_000
# Salts of a key for each task's worth of rows. More make the tasks more alike.
SALTS_PER_TASK = 8


def frequent_keys(rows: DataFrame, key: str, share: float = FREQUENT_SHARE) -> dict:
    """The frequent values of ``key`` with their shares of the rows, estimated in one pass."""
    top = F.expr(f"approx_top_k({key}, {int(1 / share)}, {TRACKED_KEYS})")
    total, found = rows.select(F.count("*"), top).first()
    often = (item for item in found or [] if item["count"] >= share * total)
    return {item["item"]: item["count"] / total for item in often if item["item"] is not None}


def spread_join(
    rows: DataFrame, facts: DataFrame, key: str, how: str = "inner", shares: dict | None = None
) -> DataFrame:
    """Join ``rows`` to the ``facts`` about their ``key``, however frequent a key is among the rows.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'. ``facts`` should have few rows
    for each key. ``shares`` has the frequent keys if they are known already; otherwise
    ``rows`` are read once more to find them, so they should be written or cheap to make.
    """
    spark = rows.sparkSession
    if shares is None:
        shares = frequent_keys(rows, key)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salts = spark.createDataFrame(
        [(value, ceil(SALTS_PER_TASK * tasks * share)) for value, share in shares.items()],
        f"`{key}` {rows.schema[key].dataType.simpleString()}, _salts int",
    )
    # Rows without a key match nothing and can go anywhere.
    spread = F.when(F.col(key).isNull(), tasks).otherwise(F.coalesce("_salts", F.lit(1)))
    dealt = rows.join(F.broadcast(salts), key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*rows.columns), spread).cast("int")
    )
    repeated = facts.join(F.broadcast(salts), key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1))
    )
    return dealt.drop("_salts").join(repeated.drop("_salts"), [key, "_salt"], how).drop("_salt")
