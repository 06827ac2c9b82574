"""Prepares a text corpus for language-model training, stage by stage.

``STAGES`` names the stages in order. Each takes (spark, docs, folder), where
``docs`` is what the stage before it kept and ``folder`` holds the corpus
tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picoseq.llm import contamination, packing, personal_data, quality, simhash
from picoseq.llm.tables import read
from picoseq.session import ensure_checkpoint_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; without usable labels it rejects none."""
    vectors, network = quality.learn(docs, read(spark, folder, "labels"))
    if network is None:
        return docs
    return docs.filter(quality.quality_score(F.col("text"), vectors, network) >= quality.GOOD)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.first_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return contamination.without_contaminated(docs, read(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind and count the characters anew."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into token sequences."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("contamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder.

    Each stage's result is written once, to a folder of this run beside the
    session's checkpoints, and read back by the next.
    """
    own = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{own}/{name}")
        docs = spark.read.parquet(f"{own}/{name}")
    return docs
