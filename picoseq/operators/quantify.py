"""Molecule counting: UMI collapse, count matrices, barcode ranks and per-sample summaries.

Input is the molecule-read table ``(run_id, sample_id, cb, insert, umi,
reads)`` (one row per distinct UMI of a cell and insert, with its read count).
Reads were pre-aggregated before any shuffle on cell or insert, so a hot cell
or a dominant miRNA never lands in one task as raw reads.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from picoseq.functions.dna import UMI_LEN

KEYS = ["run_id", "sample_id", "cb", "insert"]
# A sample owns a molecule if it has at least this percentage of its reads in the run.
OWNER_PERCENT = 80


def sequence_counts(mol: DataFrame) -> DataFrame:
    """Per (run, sample, cell, insert): distinct UMIs and reads."""
    return mol.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("umis"), F.sum("reads").alias("reads")
    )


def umi_edges(mol: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Pairs of distinct UMIs of one group that differ in exactly one position.

    Groups of one UMI are left out first. Each UMI is keyed once per masked
    position; a key holds at most one UMI per base, so whole groups are never
    compared.
    """
    size = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    masked = mol.select(*keys, "umi", size.alias("_n")).filter("_n > 1").select(
        *keys,
        "umi",
        F.explode(F.sequence(F.lit(1), F.lit(UMI_LEN))).alias("_p"),
    ).withColumn(
        "_mask",
        F.concat(F.expr("substr(umi, 1, _p - 1)"), F.lit("*"), F.expr("substr(umi, _p + 1)")),
    )
    near = masked.groupBy(*keys, "_p", "_mask").agg(F.collect_set("umi").alias("_near")).filter(F.size("_near") > 1)
    first = near.select(*keys, "_near", F.explode("_near").alias("umi_a"))
    return first.select(*keys, "umi_a", F.explode("_near").alias("umi_b")).filter(F.col("umi_a") < F.col("umi_b"))


def first_linked(groups: np.ndarray, umis: np.ndarray) -> np.ndarray:
    """For each UMI the position of the first one of its group that single substitutions chain it to."""
    codes = umis.astype(f"S{UMI_LEN}").view(np.uint64)
    near = []
    for at in range(UMI_LEN):
        masked = codes & ~(np.uint64(255) << np.uint64(8 * at))
        order = np.lexsort((masked, groups))
        opens = np.ones(len(order), bool)
        opens[1:] = (np.diff(groups[order]) != 0) | (np.diff(masked[order]) != 0)
        sizes = np.diff(np.flatnonzero(np.append(opens, True)))
        order, sizes = order[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]
        if len(order):
            near.append((order, np.cumsum(sizes) - sizes, sizes))
    first, before = np.arange(len(codes)), None
    while before is None or (first != before).any():
        before = first.copy()
        for order, starts, sizes in near:
            first[order] = np.repeat(np.minimum.reduceat(first[order], starts), sizes)
        first = first[first]
    return first


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UMIs of all lists one after another, and the number of each one's list."""
    sizes = np.diff(np.asarray(lists.offsets))
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy(zero_copy_only=False)


def with_molecule(mol: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Add ``molecule``: the smallest of the UMIs that single substitutions link to a row's own."""

    @F.arrow_udf("array<string>")
    def smallest(umis: pa.Array) -> pa.Array:
        groups, flat = _flat(umis)
        found = pa.array(flat[first_linked(groups, flat)], pa.string())
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(groups, np.arange(len(umis) + 1)), pa.int32()), found)

    several = mol.groupBy(*keys).agg(F.array_sort(F.collect_set("umi")).alias("_umis")).filter(F.size("_umis") > 1)
    linked = several.select(*keys, F.inline(F.arrays_zip(F.col("_umis").alias("umi"), smallest("_umis").alias("molecule"))))
    linked = linked.filter("umi != molecule")
    return mol.join(linked, [*keys, "umi"], "left").withColumn("molecule", F.coalesce("molecule", "umi"))


def _directional(pdf: pd.DataFrame) -> pd.DataFrame:
    """Directional grouping: a UMI absorbs a neighbour with at most about half its reads.

    Edges run a -> b when count(a) >= 2 * count(b) - 1. Groups grow from the
    most-read UMIs along edges to UMIs not yet grouped; ``merges`` is the
    number of UMIs absorbed into another's group.
    """
    counts = dict(zip(pdf["umi_a"], pdf["n_a"]))
    counts.update(zip(pdf["umi_b"], pdf["n_b"]))
    out_edges: dict[str, list[str]] = {u: [] for u in counts}
    for a, b, na, nb in zip(pdf["umi_a"], pdf["umi_b"], pdf["n_a"], pdf["n_b"]):
        if na >= 2 * nb - 1:
            out_edges[a].append(b)
        if nb >= 2 * na - 1:
            out_edges[b].append(a)
    seen: set[str] = set()
    groups = 0
    for u in sorted(counts, key=lambda x: (-counts[x], x)):
        if u in seen:
            continue
        groups += 1
        stack = [u]
        seen.add(u)
        while stack:
            for v in out_edges[stack.pop()]:
                if v not in seen:
                    seen.add(v)
                    stack.append(v)
    out = pdf.iloc[:1][[c for c in pdf.columns if c not in ("umi_a", "umi_b", "n_a", "n_b")]].copy()
    out["merges"] = len(counts) - groups
    return out


def umi_components(mol: DataFrame, keys: list[str] = KEYS, method: str = "cluster") -> DataFrame:
    """Per group: reads, distinct UMIs and molecules.

    'cluster': connected components of one-substitution links. 'directional':
    a UMI only absorbs a neighbour with at most about half its reads.
    'exact': every distinct UMI is a molecule. For 'cluster' the UMIs of a group
    come together once, as a list, and many groups are chained at a time. A list is
    bounded by the UMI space (4^8 values), whatever the group's read count.
    """
    groups = mol.groupBy(*keys)
    umis, reads = F.count(F.lit(1)).alias("umis"), F.sum("reads").alias("reads")
    if method == "exact":
        return groups.agg(umis, reads).withColumn("molecules", F.col("umis")).select(*keys, "reads", "umis", "molecules")
    if method == "cluster":

        @F.arrow_udf("long")
        def merges(umis: pa.Array) -> pa.Array:
            numbers, flat = _flat(umis)
            # Most groups have a single UMI.
            several = np.bincount(numbers, minlength=len(umis))[numbers] > 1
            own = numbers[several]
            first = first_linked(own, flat[several])
            return pa.array(np.bincount(own[first != np.arange(len(first))], minlength=len(umis)), pa.int64())

        listed = groups.agg(umis, reads, F.collect_list("umi").alias("_umis"))
        return listed.select(*keys, "reads", "umis", (F.col("umis") - merges("_umis")).alias("molecules"))
    if method != "directional":
        raise ValueError(f"unknown UMI method {method}")
    n = mol.select(*keys, "umi", "reads")
    edges = umi_edges(mol, keys).join(
        n.withColumnsRenamed({"umi": "umi_a", "reads": "n_a"}), keys + ["umi_a"]
    ).join(n.withColumnsRenamed({"umi": "umi_b", "reads": "n_b"}), keys + ["umi_b"])
    schema = ", ".join(f"{k} {mol.schema[k].dataType.simpleString()}" for k in keys) + ", merges long"
    merges = edges.groupBy(*keys).applyInPandas(_directional, schema)
    return (
        groups.agg(umis, reads).join(merges, keys, "left")
        .withColumn("molecules", F.col("umis") - F.coalesce(F.col("merges"), F.lit(0)))
        .select(*keys, "reads", "umis", "molecules")
    )


def saturation_curve(mol: DataFrame, percents: tuple[int, ...] = tuple(range(10, 101, 10))) -> DataFrame:
    """Per sample and percentage of its reads: the reads and molecules to expect at that depth.

    A molecule of r reads is still seen with probability 1 - (1 - f) ** r when
    each read is kept with probability f. Molecules are counted by r first, so
    the percentages multiply a handful of rows per sample.
    """
    by_reads = mol.groupBy("run_id", "sample_id", "reads").agg(F.count(F.lit(1)).alias("n"))
    each = by_reads.withColumn("percent", F.explode(F.array(*map(F.lit, percents))))
    kept = F.col("percent") / 100
    return each.groupBy("run_id", "sample_id", "percent").agg(
        (F.sum(F.col("n") * F.col("reads")) * F.first(kept)).alias("reads"),
        F.sum(F.col("n") * (1 - F.pow(1 - kept, F.col("reads")))).alias("molecules"),
    )


def mark_hopped(mol: DataFrame, owner_percent: int = OWNER_PERCENT) -> DataFrame:
    """Add ``hopped``: whether index hopping carried a molecule's reads into this sample.

    Reads of a run with equal cell barcode, insert and UMI stem from one molecule, which
    only one sample can own. Without an owner, its reads are marked in all samples.
    """
    total = F.sum("reads").over(Window.partitionBy("run_id", "cb", "insert", "umi"))
    return mol.withColumn("hopped", 100 * F.col("reads") < owner_percent * total)


def hopping_report(marked: DataFrame) -> DataFrame:
    """Per sample: reads and molecules, and those that are kept when hopped ones are removed."""
    kept = ~F.col("hopped")
    return marked.groupBy("run_id", "sample_id").agg(
        F.sum("reads").alias("reads"),
        F.count(F.lit(1)).alias("molecules"),
        F.sum(F.when(kept, F.col("reads")).otherwise(0)).alias("kept_reads"),
        F.count_if(kept).alias("kept_molecules"),
    )


def cell_totals(seq_counts: DataFrame) -> DataFrame:
    """Per (run, sample, cell): molecules (UMIs summed over inserts) and distinct inserts."""
    return seq_counts.groupBy("run_id", "sample_id", "cb").agg(
        F.sum("umis").alias("umis"), F.count(F.lit(1)).alias("features")
    )


def barcode_rank(seq_counts: DataFrame) -> DataFrame:
    """UMIs per cell barcode ranked in descending order per sample, cb breaking ties."""
    cells = cell_totals(seq_counts)
    w = Window.partitionBy("run_id", "sample_id").orderBy(F.desc("umis"), F.asc("cb"))
    return cells.select(
        "run_id", "sample_id", "cb", "umis", F.row_number().over(w).cast("long").alias("rank")
    )


def top_inserts(seq_counts: DataFrame, top: int = 20) -> DataFrame:
    """Per sample: the inserts with most molecules, with their share of the sample's molecules.

    The rank filter is applied as a per-partition limit before the window
    shuffle, so only ``top`` rows per sample and partition move.
    """
    per = seq_counts.groupBy("run_id", "sample_id", "insert").agg(F.sum("umis").alias("molecules"))
    totals = per.groupBy("run_id", "sample_id").agg(F.sum("molecules").alias("_total"))
    w = Window.partitionBy("run_id", "sample_id").orderBy(F.desc("molecules"), F.asc("insert"))
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
    return ranked.join(totals, ["run_id", "sample_id"]).select(
        "run_id", "sample_id", "rank", "insert", "molecules",
        (F.col("molecules") / F.col("_total")).alias("share"),
    )


def called_cells(cells: DataFrame, expected: int = 3000, quantile: float = 0.01, ratio: float = 10.0) -> DataFrame:
    """Barcodes called as cells: at least 1/ratio of the UMIs at the robust-maximum rank.

    The robust maximum is the barcode at rank ceil(quantile * min(expected,
    barcodes)) in descending UMI order; only that many top barcodes per sample
    are ever ranked.
    """
    per = cells.groupBy("run_id", "sample_id").agg(F.count(F.lit(1)).alias("_barcodes"))
    k_max = int(np.ceil(quantile * expected))
    w = Window.partitionBy("run_id", "sample_id").orderBy(F.desc("umis"))
    top = cells.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k_max)
    at_k = (
        top.join(per, ["run_id", "sample_id"])
        .filter(F.col("_r") == F.ceil(F.lit(quantile) * F.least(F.lit(expected), F.col("_barcodes"))))
        .select("run_id", "sample_id", F.col("umis").alias("_m"))
    )
    return cells.join(at_k, ["run_id", "sample_id"]).filter(F.col("umis") >= F.col("_m") / F.lit(ratio)).drop("_m")


def sparse_triplets(seq_counts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per sample: (feature_no, barcode_no, umis) triplets and the two dictionaries.

    Features (inserts) and barcodes are numbered 1, 2, ... per sample in
    ascending byte order via a range-partitioned numbering, never a
    single-task sort.
    """
    from picoseq.operators.ordering import with_row_id

    s = ["run_id", "sample_id"]
    feats = with_row_id(
        seq_counts.select(*s, "insert").distinct(), ["insert"], by=s, name="feature_no"
    )
    cbs = with_row_id(seq_counts.select(*s, "cb").distinct(), ["cb"], by=s, name="barcode_no")
    trip = (
        seq_counts.filter(F.col("umis") > 0)
        .join(feats, s + ["insert"])
        .join(cbs, s + ["cb"])
        .select(*s, "feature_no", "barcode_no", "umis")
    )
    return trip, feats, cbs
