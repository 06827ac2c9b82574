"""Per-read projections: barcode read split, UMI checks and cDNA trimming.

All of these are narrow column expressions that fuse into one code-generated
stage after demultiplexing; none shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from picoseq.functions.dna import (
    CB_LEN,
    MIN_INSERT,
    UMI_LEN,
    cdna_part,
    trimmed_insert_len,
    umi_is_bad,
)

BC_OK = "ok"
BC_WRONG_LENGTH = "wrong_length"
BC_BAD_UMI = "bad_umi"


def with_barcode(df: DataFrame, bc_read=None) -> DataFrame:
    """Add ``raw_cb``, ``umi`` and ``bc_status`` from the 24-base barcode read.

    The barcode read defaults to ``r1.seq`` followed by ``r2.seq``. Another
    length gives 'wrong_length' and null barcode and UMI; a UMI holding N or
    one repeated base gives 'bad_umi'.
    """
    bc = bc_read if bc_read is not None else F.concat(F.col("r1.seq"), F.col("r2.seq"))
    ok_len = F.length(bc) == CB_LEN + UMI_LEN
    cb = F.when(ok_len, bc.substr(1, CB_LEN))
    umi = F.when(ok_len, bc.substr(CB_LEN + 1, UMI_LEN))
    return (
        df.withColumn("raw_cb", cb)
        .withColumn("umi", umi)
        .withColumn(
            "bc_status",
            F.when(~ok_len | bc.isNull(), F.lit(BC_WRONG_LENGTH))
            .when(umi_is_bad(F.col("umi")), F.lit(BC_BAD_UMI))
            .otherwise(F.lit(BC_OK)),
        )
    )


def with_insert(df: DataFrame, seq="r3.seq", qual: str | None = None) -> DataFrame:
    """Add the trimmed ``insert`` and ``insert_len`` (and ``insert_qual`` when asked)."""
    s = F.col(seq) if isinstance(seq, str) else seq
    out = df.withColumn("insert_len", trimmed_insert_len(s)).withColumn(
        "insert", cdna_part(s, F.col("insert_len"))
    )
    if qual is not None:
        out = out.withColumn("insert_qual", cdna_part(F.col(qual), F.col("insert_len")))
    return out


def long_enough(df: DataFrame, min_len: int = MIN_INSERT) -> DataFrame:
    """Keep reads whose trimmed insert has at least ``min_len`` bases."""
    return df.filter(F.col("insert_len") >= min_len)


def trim_report(df: DataFrame, min_len: int = MIN_INSERT) -> DataFrame:
    """Per run: reads kept and reads too short after trimming."""
    return df.groupBy("run_id").agg(
        F.count_if(F.col("insert_len") >= min_len).alias("kept"),
        F.count_if(F.col("insert_len") < min_len).alias("too_short"),
    )


def split_cycles(
    df: DataFrame,
    col: str = "cycles",
    names: tuple[str, ...] = ("r1", "i1", "r2", "r3"),
    lengths: tuple[int | None, ...] = (8, 8, 16, None),
) -> DataFrame:
    """Cut a cluster's bases and qualities (``col`` as struct<seq, qual>) into reads by a cycle mask.

    ``lengths`` gives the cycles of each read in order (``y*,I*,y*,y*``); None
    takes the rest. A short cluster yields short reads, never masked or padded.
    """
    out = df
    start = 1
    for name, n in zip(names, lengths):
        take = F.length(F.col(f"{col}.seq")) if n is None else F.lit(n)
        out = out.withColumn(
            name,
            F.struct(
                F.col(f"{col}.seq").substr(F.lit(start), take).alias("seq"),
                F.col(f"{col}.qual").substr(F.lit(start), take).alias("qual"),
            ),
        )
        start += n or 0
    return out
