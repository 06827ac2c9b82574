"""Gene assignment of aligned inserts and gene-level molecule counting.

Gene sets are computed per distinct insert (the interval join sees each
sequence once, however many reads carry it) and joined to the molecule
table. Multi-gene molecules are compressed into per-cell equivalence classes
(gene set -> number of molecules) before any sharing method runs, so the
per-cell work grows with the number of distinct gene sets, not with reads.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from picoseq.operators import intervals
from picoseq.operators.catalogues import TRNA_PARTS
from picoseq.operators.quantify import umi_components
from picoseq.operators.skew import spread_join
from picoseq.session import cut_lineage

CELL = ["run_id", "sample_id", "cb"]
EM_TOLERANCE = 0.01
EM_MAX_ROUNDS = 100


def gene_rows(catalogue: DataFrame) -> DataFrame:
    """Gene-level rows of a catalogue with their own span (a gene id may sit at several loci)."""
    return catalogue.filter(F.col("type") == "gene").select(
        "gene_id", "gene_name", "gene_biotype", "chrom", "start", "end", "strand"
    )


def placement_genes(placements: DataFrame, genes: DataFrame, contained: bool = False) -> DataFrame:
    """Placements (``a_`` columns) with each gene (``b_`` columns) whose span they overlap on their strand.

    With ``contained`` a placement must lie wholly inside the gene.
    """
    a = placements.select(
        F.col("insert").alias("a_insert"), F.col("chrom").alias("a_chrom"),
        F.col("start").alias("a_start"), F.col("end").alias("a_end"), F.col("strand").alias("a_strand"),
    )
    b = genes.select(
        F.col("gene_id").alias("b_gene_id"), F.col("gene_name").alias("b_gene_name"),
        F.col("chrom").alias("b_chrom"), F.col("start").alias("b_start"),
        F.col("end").alias("b_end"), F.col("strand").alias("b_strand"),
    )
    pairs = intervals.overlap_join(a, b, strand="same")
    if contained:
        pairs = pairs.filter((F.col("a_start") >= F.col("b_start")) & (F.col("a_end") <= F.col("b_end")))
    return pairs


def insert_genes(placements: DataFrame, genes: DataFrame, contained: bool = False) -> DataFrame:
    """Per placed insert: the sorted set of genes that any of its placements overlaps on its strand.

    With ``contained`` a placement must lie wholly inside the gene. Inserts
    whose placements hit no gene get an empty set.
    """
    pairs = placement_genes(placements, genes, contained)
    # One name per gene, so that ids and names stay side by side.
    named = pairs.groupBy(F.col("a_insert").alias("insert"), F.col("b_gene_id").alias("id")).agg(
        F.coalesce(F.min("b_gene_name"), F.lit("")).alias("name")
    )
    sets = named.groupBy("insert").agg(F.array_sort(F.collect_list(F.struct("id", "name"))).alias("_genes"))
    sets = sets.select("insert", F.col("_genes.id").alias("genes"), F.col("_genes.name").alias("gene_names"))
    placed = placements.select("insert").distinct()
    return placed.join(sets, "insert", "left").select(
        "insert",
        F.coalesce(F.col("genes"), F.array().cast("array<string>")).alias("genes"),
        F.coalesce(F.col("gene_names"), F.array().cast("array<string>")).alias("gene_names"),
    )


def feature_status(genes: DataFrame) -> DataFrame:
    """'unmapped' (no set), 'no_gene', 'one_gene' or 'multi_gene' from a gene-set column."""
    n = F.size("genes")
    return genes.withColumn(
        "status",
        F.when(F.col("genes").isNull(), "unmapped")
        .when(n == 0, "no_gene")
        .when(n == 1, "one_gene")
        .otherwise("multi_gene"),
    )


def gene_molecules(mol: DataFrame, sets: DataFrame) -> DataFrame:
    """Molecule table (run, sample, cb, insert, umi, reads) with the insert's gene set."""
    return spread_join(mol, sets.filter(F.size("genes") > 0), "insert")


def round_counts(mol: DataFrame, rounds: DataFrame) -> DataFrame:
    """Per (run, sample, cell, round): molecules and reads.

    ``rounds`` has, for each insert, its ``round`` and the ``genes`` found there. A UMI of a
    cell counts once in a round, for the gene set with most of its reads, and UMIs of one
    set that are chained by single substitutions are one molecule.
    """
    named = rounds.select("insert", "round", F.array_join("genes", ";").alias("gene_set"))
    found = spread_join(mol, named, "insert")
    per_set = found.groupBy(*CELL, "round", "umi", "gene_set").agg(F.sum("reads").alias("reads"))
    per_umi = per_set.groupBy(*CELL, "round", "umi").agg(
        F.max_by("gene_set", F.struct("reads", "gene_set")).alias("gene_set"), F.sum("reads").alias("reads")
    )
    collapsed = umi_components(cut_lineage(per_umi), [*CELL, "round", "gene_set"])
    return collapsed.groupBy(*CELL, "round").agg(
        F.sum("molecules").cast("long").alias("molecules"), F.sum("reads").alias("reads")
    )


def single_gene_counts(mg: DataFrame) -> DataFrame:
    """Per (run, sample, cell, gene): molecules and reads of single-gene inserts.

    A UMI seen with several inserts of the same gene counts once, and so do
    UMIs of a cell and gene that are chained by single substitutions.
    """
    single = mg.filter(F.size("genes") == 1).withColumn("gene_id", F.col("genes")[0])
    per_umi = single.groupBy(*CELL, "gene_id", "umi").agg(F.sum("reads").alias("reads"))
    collapsed = umi_components(cut_lineage(per_umi), [*CELL, "gene_id"])
    return collapsed.select(*CELL, "gene_id", F.col("molecules").alias("umis"), "reads")


def end_offsets(placements: DataFrame, padded: DataFrame, pad: int) -> DataFrame:
    """Per insert and mature miRNA: how far the insert starts and ends from the annotated ends.

    ``padded`` holds the mature intervals widened by ``pad``. Both offsets run
    along the strand, positive towards the 3' end. Of several placements the
    closest counts, then the one with the least offsets.
    """
    pairs = placement_genes(placements, padded, contained=True)
    left = F.col("a_start") - (F.col("b_start") + pad)
    right = F.col("a_end") - (F.col("b_end") - pad)
    forward = F.col("a_strand") == "+"
    moved = pairs.select(
        F.col("a_insert").alias("insert"),
        F.col("b_gene_id").alias("gene_id"),
        F.when(forward, left).otherwise(-right).cast("int").alias("offset5"),
        F.when(forward, right).otherwise(-left).cast("int").alias("offset3"),
    )
    distance = (F.abs("offset5") + F.abs("offset3")).alias("distance")
    least = moved.groupBy("insert", "gene_id").agg(F.min(F.struct(distance, "offset5", "offset3")).alias("least"))
    return least.select("insert", "gene_id", "least.offset5", "least.offset3")


def isomir_counts(mg: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per cell, mature miRNA and offsets of both ends: molecules (``umis``) and reads of single-gene inserts."""
    keys = [*CELL, "gene_id", "offset5", "offset3"]
    single = mg.filter(F.size("genes") == 1).withColumn("gene_id", F.col("genes")[0])
    per_umi = single.join(offsets, ["insert", "gene_id"]).groupBy(*keys, "umi").agg(F.sum("reads").alias("reads"))
    collapsed = umi_components(cut_lineage(per_umi), keys)
    return collapsed.select(*keys, F.col("molecules").alias("umis"), "reads")


def trna_fragments(placements: DataFrame, parts: DataFrame) -> DataFrame:
    """Per insert that lies inside parts of a single tRNA: its ``trna`` and ``fragment``."""
    named = parts.withColumnsRenamed({"trna": "gene_id", "part": "gene_name"})
    order = F.array(*map(F.lit, TRNA_PARTS))
    found = placement_genes(placements, named, contained=True).groupBy(F.col("a_insert").alias("insert")).agg(
        F.min("b_gene_id").alias("trna"),
        F.max("b_gene_id").alias("other"),
        F.min(F.array_position(order, F.col("b_gene_name"))).cast("int").alias("first"),
    )
    return found.filter("trna = other").select("insert", "trna", F.element_at(order, F.col("first")).alias("fragment"))


def fragment_counts(mol: DataFrame, fragments: DataFrame) -> DataFrame:
    """Per cell, tRNA and fragment: molecules (``umis``) and reads."""
    keys = [*CELL, "trna", "fragment"]
    per_umi = spread_join(mol, fragments, "insert").groupBy(*keys, "umi").agg(F.sum("reads").alias("reads"))
    return umi_components(cut_lineage(per_umi), keys).select(*keys, F.col("molecules").alias("umis"), "reads")


def marker_scores(counts: DataFrame, cells: DataFrame) -> DataFrame:
    """Per sample and gene of its run: how well the gene's level tells the sample's cells from the others.

    ``counts`` has the ``umis`` of each cell and gene, ``cells`` the cells to compare. The
    level of a gene is its share of a cell's UMIs. ``auc`` is the share of pairs of a cell of
    the sample and one of the run's other samples in which the first has the higher level,
    equal ones counting half. It follows from the sum of the sample's ranks; only cells with
    the gene are ranked, as all others tie below them. Runs with a single sample are left out.
    """
    counts = cut_lineage(counts.join(cells.select(*CELL), CELL, "left_semi"))
    totals = counts.groupBy(*CELL).agg(F.sum("umis").alias("total"))
    levels = counts.join(totals, CELL).withColumn("level", F.col("umis") / F.col("total"))
    by_level = Window.partitionBy("run_id", "gene_id").orderBy("level")
    equal = F.count(F.lit(1)).over(by_level.rangeBetween(Window.currentRow, Window.currentRow))
    ranks = cut_lineage(
        levels.withColumn("rank", F.rank().over(by_level) + (equal - 1) / 2)
        .groupBy("run_id", "gene_id", "sample_id")
        .agg(F.sum("rank").alias("ranks"), F.count(F.lit(1)).alias("own"))
    )
    sizes = totals.groupBy("run_id", "sample_id").agg(F.count(F.lit(1)).alias("cells"))
    runs = sizes.groupBy("run_id").agg(
        F.sum("cells").alias("all_cells"), F.collect_list(F.struct("sample_id", "cells")).alias("samples")
    )
    genes = ranks.groupBy("run_id", "gene_id").agg(F.sum("own").alias("all_own"))
    pairs = genes.join(runs.filter(F.size("samples") > 1), "run_id").select(
        "run_id", "gene_id", "all_own", "all_cells", F.inline("samples")
    )
    own, without = F.coalesce("own", F.lit(0)), F.col("all_cells") - F.col("all_own")
    summed = F.coalesce("ranks", F.lit(0.0)) + own * without + (F.col("cells") - own) * (without + 1) / 2
    least = F.col("cells") * (F.col("cells") + 1) / 2
    return pairs.join(ranks, ["run_id", "gene_id", "sample_id"], "left").select(
        "run_id",
        "sample_id",
        "gene_id",
        ((summed - least) / (F.col("cells") * (F.col("all_cells") - F.col("cells")))).alias("auc"),
        own.cast("long").alias("cells_with"),
        (F.col("all_own") - own).cast("long").alias("others_with"),
    )


def multi_gene_classes(mg: DataFrame) -> DataFrame:
    """Per cell: equivalence classes (gene set, molecules) of multi-gene molecules.

    A molecule is a UMI of a cell; its gene set is the intersection over its
    multi-gene inserts. UMIs already counted for a single gene in that cell,
    and empty intersections, are not shared. UMIs of a cell and gene set that
    are chained by single substitutions are one molecule.
    """
    single_umis = mg.filter(F.size("genes") == 1).select(*CELL, "umi").distinct()
    multi = mg.filter(F.size("genes") > 1).join(single_umis, CELL + ["umi"], "left_anti")
    per_umi = multi.groupBy(*CELL, "umi").agg(F.collect_set("genes").alias("_sets"), F.sum("reads").alias("reads"))
    per_umi = per_umi.withColumn(
        "genes",
        F.array_sort(
            F.aggregate("_sets", F.col("_sets")[0], lambda acc, x: F.array_intersect(acc, x))
        ),
    ).filter(F.size("genes") > 0)
    keyed = per_umi.select(*CELL, F.array_join("genes", "\t").alias("gene_set"), "umi", "reads")
    collapsed = umi_components(cut_lineage(keyed), [*CELL, "gene_set"])
    return collapsed.select(*CELL, F.split("gene_set", "\t").alias("genes"), "molecules")


def _exploded(classes: DataFrame) -> DataFrame:
    return classes.withColumn("class_id", F.xxhash64(F.array_join("genes", "\u0001"))).select(
        *CELL, "class_id", "molecules", F.size("genes").alias("k"), F.explode("genes").alias("gene_id")
    )


def _finish(single: DataFrame, shares: DataFrame) -> DataFrame:
    """Single-gene UMIs plus shared multi-gene molecules per (cell, gene)."""
    out = single.select(*CELL, "gene_id", F.col("umis").alias("unique")).join(
        shares, CELL + ["gene_id"], "full_outer"
    )
    return out.select(
        *CELL,
        "gene_id",
        F.coalesce(F.col("unique"), F.lit(0)).cast("long").alias("unique"),
        F.coalesce(F.col("shared"), F.lit(0.0)).alias("shared"),
    ).withColumn("umis", F.col("unique") + F.col("shared"))


def uniform_shares(classes: DataFrame) -> DataFrame:
    """Each class gives molecules / |G| to every gene of G."""
    return _exploded(classes).groupBy(*CELL, "gene_id").agg(
        F.sum(F.col("molecules") / F.col("k")).alias("shared")
    )


def _weighted(classes: DataFrame, weights: DataFrame) -> DataFrame:
    """Share each class in proportion to per-(cell, gene) weights, uniformly when all are zero."""
    ex = _exploded(classes).join(weights, CELL + ["gene_id"], "left").withColumn(
        "w", F.coalesce(F.col("w"), F.lit(0.0))
    )
    total = F.sum("w").over(Window.partitionBy(*CELL, "class_id"))
    ex = ex.withColumn("_tot", total)
    share = F.when(F.col("_tot") > 0, F.col("molecules") * F.col("w") / F.col("_tot")).otherwise(
        F.col("molecules") / F.col("k")
    )
    return ex.groupBy(*CELL, "gene_id").agg(F.sum(share).alias("shared"))


def distribute(single: DataFrame, classes: DataFrame, method: str = "Uniform") -> DataFrame:
    """Gene counts per cell with multi-gene molecules shared by ``method``.

    'Uniform': equal shares. 'PropUnique': in proportion to the cell's
    single-gene counts (uniform if all zero). 'Rescue': in proportion to
    single-gene plus uniform counts. 'EM': the rescue step repeated on its own
    result until the largest change is below 0.01 or after 100 rounds.
    Totals are conserved: the shares of a class sum to its molecules.
    """
    if method == "Uniform":
        return _finish(single, uniform_shares(classes))
    if method == "PropUnique":
        w = single.select(*CELL, "gene_id", F.col("umis").cast("double").alias("w"))
        return _finish(single, _weighted(classes, w))
    if method == "Rescue":
        return _finish(single, _weighted(classes, _rescue_weights(single, classes)))
    if method == "EM":
        return _finish(single, em_shares(single, classes))
    raise ValueError(f"unknown multi-gene method {method}")


def _rescue_weights(single: DataFrame, classes: DataFrame) -> DataFrame:
    uni = uniform_shares(classes)
    return (
        single.select(*CELL, "gene_id", F.col("umis").cast("double").alias("u"))
        .join(uni, CELL + ["gene_id"], "full_outer")
        .select(*CELL, "gene_id", (F.coalesce("u", F.lit(0.0)) + F.coalesce("shared", F.lit(0.0))).alias("w"))
    )


def _em(cells: pa.Array, tol: float, rounds: int) -> pa.Array:
    """EM over the classes of each cell: theta_g = unique_g + sum_c m_c * theta_g / sum_{G_c} theta.

    All cells of a batch take their rounds together; one that has settled takes no more.
    """
    offsets = np.asarray(cells.offsets)
    numbers = np.repeat(np.arange(len(cells)), np.diff(offsets))
    gene_id, class_id, molecules, u = cells.flatten().flatten()
    names, classes = gene_id.dictionary_encode(), class_id.dictionary_encode()
    size = len(names.dictionary)
    genes, gidx = np.unique(numbers * size + np.asarray(names.indices), return_inverse=True)
    _, cidx = np.unique(numbers * len(classes.dictionary) + np.asarray(classes.indices), return_inverse=True)
    unique = np.zeros(len(genes))
    unique[gidx] = np.asarray(u)
    mol, k = np.asarray(molecules).astype(float), np.bincount(cidx)[cidx]
    theta = unique + np.bincount(gidx, weights=mol / k, minlength=len(genes))
    ends = np.searchsorted(genes, np.arange(len(cells) + 1) * size)
    moving = np.ones(len(genes), bool)
    for _ in range(rounds):
        weight = theta[gidx]
        total = np.bincount(cidx, weights=weight)[cidx]
        share = np.divide(weight, total, out=1 / k, where=total > 0)
        new = np.where(moving, unique + np.bincount(gidx, weights=mol * share, minlength=len(genes)), theta)
        change = np.maximum.reduceat(np.abs(new - theta), ends[:-1])
        moving, theta = np.repeat(change >= tol, np.diff(ends)), new
        if not moving.any():
            break
        gidx, cidx, mol, k = (column[moving[gidx]] for column in (gidx, cidx, mol, k))
    shares = pa.StructArray.from_arrays(
        [names.dictionary.take(pa.array(genes % size)), pa.array(theta - unique)], ["gene_id", "shared"]
    )
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), shares)


def em_shares(single: DataFrame, classes: DataFrame, tol: float = EM_TOLERANCE, rounds: int = EM_MAX_ROUNDS) -> DataFrame:
    """Multi-gene shares after expectation-maximisation per cell.

    A cell's list holds its equivalence classes exploded by gene, bounded by
    the distinct gene sets seen in that cell.
    """

    @F.arrow_udf("array<struct<gene_id: string, shared: double>>")
    def shares(cells: pa.Array) -> pa.Array:
        return _em(cells, tol, rounds)

    ex = _exploded(classes).join(
        single.select(*CELL, "gene_id", F.col("umis").alias("u")), CELL + ["gene_id"], "left"
    ).withColumn("u", F.coalesce(F.col("u"), F.lit(0)))
    cells = ex.groupBy(*CELL).agg(F.collect_list(F.struct("gene_id", "class_id", "molecules", "u")).alias("_rows"))
    return cells.select(*CELL, F.inline(shares("_rows")))
