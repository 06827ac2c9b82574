"""Reading a corpus folder and naming its rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A key that tells documents apart even where ids repeat or are missing.

    Rows that agree in id and text are one document: they get the same key and
    therefore the same result.
    """
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("hash"))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; letters outside ASCII keep their case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
