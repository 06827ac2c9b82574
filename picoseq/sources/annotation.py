"""GFF3 and GTF scans: text lines -> typed nine-field rows with ordered attribute lists.

Lines come either from a line table ``(catalog, line_no, text)`` or from text
files read with ``spark.read.text`` (plain or gzipped), numbered in file
order. Attributes are kept as ``array<struct<key, value>>`` because keys may
repeat; ``attr_first``/``attr_last``/``attr_all`` read them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FIELDS = ["chrom", "source", "type", "start", "end", "score", "strand", "phase"]

# GFF3 attributes: parts split on ';', each at its first '=', a value holding
# commas giving one pair per item. Empty parts are skipped.
_GFF3_ATTRS = (
    "flatten(transform(filter(split(_attr, ';'), p -> p != ''), "
    "p -> IF(instr(p, '=') > 0, "
    "transform(split(substr(p, instr(p, '=') + 1), ','), "
    "v -> named_struct('key', substring_index(p, '=', 1), 'value', v)), "
    "array(named_struct('key', p, 'value', CAST(NULL AS STRING))))))"
)

# GTF attributes: a key, white space, then a quoted value (which may hold ';')
# or an unquoted value up to the next ';'.
_GTF_PAIR = r'([^\s;"]+)\s+("[^"]*"|[^;]*)'
_GTF_ATTRS = (
    "transform(arrays_zip(_keys, _vals), "
    "z -> named_struct('key', z._keys, 'value', "
    "IF(startswith(trim(z._vals), '\"') AND endswith(trim(z._vals), '\"') AND length(trim(z._vals)) >= 2, "
    "substr(trim(z._vals), 2, length(trim(z._vals)) - 2), trim(z._vals))))"
)


def _typed(df: DataFrame, attrs_sql: str) -> DataFrame:
    f = F.split(F.col("_line"), "\t", -1)

    def field(i: int) -> Column:
        return F.try_element_at(f, F.lit(i + 1))

    return (
        df.withColumn("_f", f)
        .select(
            *[c for c in df.columns if c not in ("_line", "text")],
            field(0).alias("chrom"),
            field(1).alias("source"),
            field(2).alias("type"),
            F.expr("try_cast(try_element_at(_f, 4) AS BIGINT)").alias("start"),
            F.expr("try_cast(try_element_at(_f, 5) AS BIGINT)").alias("end"),
            F.expr("try_cast(nullif(try_element_at(_f, 6), '.') AS DOUBLE)").alias("score"),
            field(6).alias("strand"),
            F.expr("try_cast(nullif(try_element_at(_f, 8), '.') AS INT)").alias("phase"),
            field(8).alias("_attr"),
        )
        .withColumns(
            {
                "_keys": F.regexp_extract_all(F.col("_attr"), F.lit(_GTF_PAIR), F.lit(1)),
                "_vals": F.regexp_extract_all(F.col("_attr"), F.lit(_GTF_PAIR), F.lit(2)),
            }
        )
        .withColumn("attrs", F.expr(attrs_sql))
        .drop("_attr", "_keys", "_vals")
    )


def _content(lines: DataFrame) -> DataFrame:
    """Drop a trailing carriage return, empty lines and '#' comment lines."""
    return lines.withColumn("_line", F.regexp_replace(F.col("text"), "\r$", "")).filter(
        (F.col("_line") != "") & ~F.col("_line").startswith("#")
    )


def parse_gff3(lines: DataFrame) -> DataFrame:
    """GFF3 lines -> (…, chrom, source, type, start, end, score, strand, phase, attrs).

    Columns of ``lines`` other than ``text`` (catalog, line_no) are kept.
    '.' becomes null in score and phase; values are not decoded or trimmed.
    """
    return _typed(_content(lines), _GFF3_ATTRS)


def parse_gtf(lines: DataFrame) -> DataFrame:
    """GTF lines -> typed nine-field rows with ``key "value";`` attributes.

    Quoted values may hold ';'; unquoted values are kept verbatim; the last
    ';' is optional and repeated keys are all kept.
    """
    return _typed(_content(lines), _GTF_ATTRS)


def catalog_lines(lines: DataFrame, *catalogs: str) -> DataFrame:
    """Rows of the named catalogues from a line table."""
    return lines.filter(F.col("catalog").isin(*catalogs))


def read_annotation_text(spark: SparkSession, paths: list[str] | str, catalog: str) -> DataFrame:
    """Text files (plain or gzipped) -> (catalog, line_no, text) in file order.

    Each file is one split when gzipped; line numbers restart per file and
    follow the row order of the scan within a file.
    """
    from picoseq.operators.ordering import with_row_id

    df = (
        spark.read.text(paths)
        .withColumn("_file", F.col("_metadata.file_path"))
        .withColumn("_start", F.col("_metadata.file_block_start"))
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    numbered = with_row_id(df, ["_start", "_seq"], by=["_file"], name="line_no")
    return numbered.select(F.lit(catalog).alias("catalog"), "_file", "line_no", F.col("value").alias("text"))


def attr_first(key: str, attrs: str = "attrs") -> Column:
    """Value of the first attribute named ``key`` (null when absent)."""
    return F.expr(f"try_element_at(filter({attrs}, a -> a.key = '{key}'), 1).value")


def attr_last(key: str, attrs: str = "attrs") -> Column:
    """Value of the last attribute named ``key`` (null when absent)."""
    return F.expr(f"try_element_at(filter({attrs}, a -> a.key = '{key}'), -1).value")


def attr_all(key: str, attrs: str = "attrs") -> Column:
    """All values of attributes named ``key``, in written order."""
    return F.expr(f"transform(filter({attrs}, a -> a.key = '{key}'), a -> a.value)")
