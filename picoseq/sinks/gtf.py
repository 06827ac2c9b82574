"""GTF rendering and writing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Attributes written to the ninth GTF field, in this order.
GTF_ATTRIBUTES = [
    "gene_id", "gene_biotype", "gene_name",
    "transcript_id", "transcript_biotype", "transcript_name", "exon_id",
]


def gtf_text(attributes: list[str] | None = None) -> Column:
    """One GTF line from the feature columns.

    Null score and phase become '.'; each non-null attribute is written as
    ``key "value";``, pairs separated by one space; null attributes are left
    out.
    """
    attributes = attributes or GTF_ATTRIBUTES
    parts = [
        F.when(F.col(a).isNotNull(), F.concat(F.lit(f'{a} "'), F.col(a), F.lit('";')))
        for a in attributes
    ]
    return F.concat_ws(
        "\t",
        F.col("chrom"),
        F.col("source"),
        F.col("type"),
        F.col("start").cast("string"),
        F.col("end").cast("string"),
        F.coalesce(F.col("score").cast("string"), F.lit(".")),
        F.col("strand"),
        F.coalesce(F.col("phase").cast("string"), F.lit(".")),
        F.concat_ws(" ", *parts),
    )


def write_gtf(features: DataFrame, path: str, gzip: bool = True) -> None:
    """Write features as GTF text, keeping the DataFrame's row order within each file."""
    out = features.select(gtf_text().alias("value"))
    writer = out.write.mode("overwrite")
    if gzip:
        writer = writer.option("compression", "gzip")
    writer.text(path)
