"""DNA string expressions: reverse complement, Hamming distance, read trimming, UMIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Poly-A adapter: the leftmost run of this many A bases starts the adapter.
POLYA_RUN = 8
# A shorter trailing run of A bases, of this many bases or more, is cut too.
POLYA_TAIL_MIN = 3
# Leading cDNA bases removed before the adapter search.
CDNA_PREFIX = 4
# Shortest insert kept after trimming.
MIN_INSERT = 15
# Barcode read layout: cell barcode bases 1-16, UMI bases 17-24.
CB_LEN = 16
UMI_LEN = 8


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def revcomp(seq) -> Column:
    """Reverse complement of an upper-case ACGTN string."""
    return F.reverse(F.translate(col_of(seq), "ACGTN", "TGCAN"))


def hamming_sql(a: str, b: str, n_mismatch: bool = True) -> str:
    """SQL text of :func:`hamming` over two SQL expressions.

    Both strings are split into characters once and compared pairwise, so the
    cost is linear in the length (character-indexed ``substr`` would walk the
    string from its start for every position).
    """
    cond = "x != y"
    if n_mismatch:
        cond += " OR x = 'N' OR y = 'N'"
    return (
        f"CAST(size(filter(zip_with(split({a}, ''), split({b}, ''), "
        f"(x, y) -> coalesce({cond}, true)), z -> z)) AS INT)"
    )


def hamming(a, b, n_mismatch: bool = True) -> Column:
    """Number of differing positions of two strings.

    Positions past the end of the shorter string count as differences, so
    strings of unequal length compare over the shorter with the excess added.
    With ``n_mismatch`` an ``N`` on either side always counts as a difference.
    Arguments are column names (or SQL expressions given as strings) or Columns.
    """
    if isinstance(a, str) and isinstance(b, str):
        return F.expr(hamming_sql(_sql_ref(a), _sql_ref(b), n_mismatch))

    def differs(x: Column, y: Column) -> Column:
        p = x != y
        if n_mismatch:
            p = p | (x == F.lit("N")) | (y == F.lit("N"))
        return F.coalesce(p, F.lit(True))

    pairs = F.zip_with(F.split(col_of(a), ""), F.split(col_of(b), ""), differs)
    return F.size(F.filter(pairs, lambda z: z)).cast("int")


def _sql_ref(name: str) -> str:
    return name if any(ch in name for ch in "(). ") else f"`{name}`"


def clean_dna(c) -> Column:
    """Trim white space (tabs included) and upper-case; used for indexes and barcodes."""
    return F.upper(F.regexp_replace(col_of(c), r"^\s+|\s+$", ""))


def is_acgt(c, length: int | None = None) -> Column:
    """True when the string holds only A, C, G, T (and has ``length`` characters)."""
    pat = "^[ACGT]+$" if length is None else f"^[ACGT]{{{length}}}$"
    return F.coalesce(col_of(c).rlike(pat), F.lit(False))


def trimmed_insert_len(r3_seq) -> Column:
    """Length of the insert left after removing the prefix and the poly-A adapter.

    The cDNA is the read without its first four bases. It is cut before the
    leftmost run of eight A; failing that, a trailing run of three to seven A
    is removed. N never counts as A.
    """
    cdna = F.substring(col_of(r3_seq), F.lit(CDNA_PREFIX + 1), F.length(col_of(r3_seq)))
    n = F.length(cdna)
    hit = F.instr(cdna, "A" * POLYA_RUN)
    tail = n - F.length(F.regexp_replace(cdna, "A+$", ""))
    return (
        F.when(hit > 0, hit - 1)
        .when((tail >= POLYA_TAIL_MIN) & (tail < POLYA_RUN), n - tail)
        .otherwise(n)
        .cast("int")
    )


def cdna_part(c, length: Column) -> Column:
    """The first ``length`` characters after the cDNA prefix (sequence or quality)."""
    return col_of(c).substr(F.lit(CDNA_PREFIX + 1), length)


def umi_is_bad(umi) -> Column:
    """A UMI that holds an N or repeats one base along its whole length."""
    u = col_of(umi)
    return (F.instr(u, "N") > 0) | (F.length(F.replace(u, u.substr(1, 1), F.lit(""))) == 0)
