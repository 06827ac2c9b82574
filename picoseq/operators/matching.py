"""Approximate string matching as equi-joins: pairs within d substitutions.

Two strings within ``d`` substitutions agree exactly on at least ``k - d`` of
``k`` segments (pigeonhole). Each string is therefore emitted once per
combination of ``k - d`` segments, keyed by the concatenated segments, and the
two sides are equi-joined on that key. A pair that agrees on several
combinations is kept only under the first one (the first ``k - d`` agreeing
segments in order), so every pair comes out exactly once without a
``distinct``. The candidates are then verified with an exact distance.

No group is ever compared all-against-all: a key holds only strings that share
``k - d`` whole segments, so the join output stays close to the true pairs.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from picoseq.functions.dna import hamming


def _q(name: str) -> str:
    return f"`{name}`"


def _segments_sql(s: str, length: str, k: int) -> list[str]:
    """SQL text of the k near-equal segments of string ``s`` of length ``length``."""
    b = [f"CAST(floor({length} * {j} / {k}) AS INT)" for j in range(k + 1)]
    return [f"substr({s}, {b[j]} + 1, {b[j + 1]} - {b[j]})" for j in range(k)]


def _keys_sql(s: str, length: str, k: int, combos: list[tuple[int, ...]]) -> str:
    segs = _segments_sql(s, length, k)
    items = [
        f"named_struct('t', {t}, 'key', concat_ws('|', {', '.join(segs[j] for j in combo)}))"
        for t, combo in enumerate(combos)
    ]
    return f"array({', '.join(items)})"


def default_segments(d: int) -> int:
    """Segments per string: keys stay long (selective) while combinations stay few."""
    return 2 * d + 2


def hamming_pairs(
    left: DataFrame,
    right: DataFrame,
    left_str: str,
    right_str: str,
    d: int,
    on: list[str] | None = None,
    k: int | None = None,
    n_mismatch: bool = True,
    unequal_lengths: bool = False,
) -> DataFrame:
    """Join rows of ``left`` and ``right`` whose strings differ in at most ``d`` positions.

    ``on`` are extra equality keys (e.g. the run). Column names of the two
    sides must not clash apart from ``on``. The result holds both sides'
    columns plus ``distance``. With ``n_mismatch`` an N never matches.
    With ``unequal_lengths`` strings of different length compare over the
    shorter with the excess counted as mismatches; each unordered length pair
    is then produced with the shorter (or equal) string on the left.
    """
    on = list(on or [])
    k = k or default_segments(d)
    s = k - d
    combos = list(combinations(range(k), s))
    ls, rs = _q(left_str), _q(right_str)
    lkeys = left.withColumn("_c", F.length(F.col(left_str))).withColumn(
        "_k", F.explode(F.expr(_keys_sql(ls, "_c", k, combos)))
    )
    if unequal_lengths:
        rkeys = right.withColumn(
            "_c", F.expr(f"explode(sequence(greatest(length({rs}) - {d}, 1), length({rs})))")
        )
    else:
        rkeys = right.withColumn("_c", F.length(F.col(right_str)))
    rkeys = rkeys.withColumn("_k", F.explode(F.expr(_keys_sql(f"substr({rs}, 1, _c)", "_c", k, combos))))
    if n_mismatch:
        lkeys = lkeys.filter(F.instr(F.col("_k.key"), "N") == 0)
        rkeys = rkeys.filter(F.instr(F.col("_k.key"), "N") == 0)
    lkeys = lkeys.select("*", F.col("_k.t").alias("_t"), F.col("_k.key").alias("_key")).drop("_k")
    rkeys = rkeys.select("*", F.col("_k.t").alias("_t"), F.col("_k.key").alias("_key")).drop("_k")

    joined = lkeys.join(rkeys, on=on + ["_c", "_t", "_key"], how="inner")

    # Keep the pair only under its first combination of agreeing segments.
    lseg = _segments_sql(ls, "_c", k)
    rseg = _segments_sql(f"substr({rs}, 1, _c)", "_c", k)
    agree = []
    for j in range(k):
        eq = f"{lseg[j]} = {rseg[j]}"
        if n_mismatch:
            eq += f" AND instr({lseg[j]}, 'N') = 0"
        agree.append(f"CASE WHEN {eq} THEN {j} END")
    combo_sql = "array(" + ", ".join("array(" + ", ".join(map(str, c)) + ")" for c in combos) + ")"
    canonical = (
        f"slice(filter(array({', '.join(agree)}), x -> x IS NOT NULL), 1, {s}) "
        f"= element_at({combo_sql}, _t + 1)"
    )
    return (
        joined.filter(F.expr(canonical))
        .withColumn("distance", hamming(left_str, right_str, n_mismatch=n_mismatch))
        .filter(F.col("distance") <= d)
        .drop("_c", "_t", "_key")
    )


def within_one(
    queries: DataFrame,
    dictionary: DataFrame,
    query_col: str,
    dict_col: str,
    on: list[str] | None = None,
) -> DataFrame:
    """Dictionary entries at exactly one substitution from each query string.

    Queries and dictionary entries are assumed distinct and of equal length;
    an N in a query is a mismatch. Returns query rows joined to candidates.
    """
    pairs = hamming_pairs(queries, dictionary, query_col, dict_col, d=1, on=on)
    return pairs.filter(F.col("distance") == 1)
