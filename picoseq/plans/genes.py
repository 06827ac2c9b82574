"""Gene-level jobs: gene assignment of reads, count matrices, multi-gene sharing and tagging."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from picoseq.functions.dna import MIN_INSERT
from picoseq.operators import align
from picoseq.operators import catalogues as cat
from picoseq.operators import genes as gn
from picoseq.operators import intervals
from picoseq.operators import quantify as q
from picoseq.operators.coverage import depth_stretches
from picoseq.operators.demux import UNDETERMINED, distinct_clusters
from picoseq.operators.reads import BC_OK, with_barcode, with_insert
from picoseq.operators.skew import frequent_keys, spread_join
from picoseq.plans import inputs
from picoseq.plans.alignment import genome_chunks
from picoseq.plans.annotation import _gff3, gene_loci, merged_catalogue
from picoseq.plans.counts import molecule_reads
from picoseq.plans.reads import trimmed_inserts, trimmed_reads
from picoseq.session import cut_lineage, ensure_checkpoint_dir
from picoseq.sinks.files import publish_files, publish_small_files, safe_name
from picoseq.sources.fastq_files import read_fastq_files


# Files that the cells of all runs are dealt to.
CELL_BUCKETS = 256


def kept_placements(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted placements of every distinct trimmed insert of the clusters."""
    return align.accepted(align.place_inserts(trimmed_inserts(spark, folder), genome_chunks(spark, folder)))


def catalogue_genes(spark: SparkSession, folder: str) -> DataFrame:
    """The gene loci of the merged catalogue."""
    return gene_loci(spark, folder)


def insert_gene_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Per placed insert: its gene set (possibly empty) and gene names."""
    return gn.insert_genes(kept_placements(spark, folder), catalogue_genes(spark, folder))


def assign_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Per aligned read: the catalogue genes overlapping any of its placements on the same strand."""
    reads = cut_lineage(trimmed_reads(spark, folder).select("run_id", "read_id", "insert", "insert_len"))
    sets = gn.insert_genes(placements_of(spark, folder, reads.filter(F.col("insert_len") >= MIN_INSERT)),
                           catalogue_genes(spark, folder))
    out = spread_join(reads, sets, "insert")
    return gn.feature_status(out).select(
        "run_id", "read_id", "insert", "genes", "gene_names",
        F.size("genes").alias("n_genes"), "status",
    )


def feature_status_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Reads per gene-assignment outcome per sample: unmapped, no gene, one gene, multi-gene."""
    # Counted per insert first: the join sees a frequent insert once, not once per read.
    inserts = cut_lineage(
        inputs.assigned_reads(spark, folder)
        .groupBy("run_id", "sample_id", "insert", "insert_len")
        .agg(F.count(F.lit(1)).alias("reads"))
    )
    placed = placements_of(spark, folder, inserts.filter(F.col("insert_len") >= MIN_INSERT))
    sets = gn.insert_genes(placed, catalogue_genes(spark, folder)).select("insert", "genes")
    out = gn.feature_status(inserts.join(sets, "insert", "left"))
    return out.groupBy("run_id", "sample_id", "status").agg(F.sum("reads").alias("reads"))


def molecule_gene_sets(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The counted molecule table (written once) and the gene sets of its distinct inserts.

    Only inserts that carry counted molecules are aligned, and the clusters are
    de-duplicated once for both.
    """
    mol = cut_lineage(molecule_reads(spark, folder))
    return mol, gn.insert_genes(placements_of(spark, folder, mol), catalogue_genes(spark, folder))


def placements_of(spark: SparkSession, folder: str, mol: DataFrame) -> DataFrame:
    """Accepted placements of the distinct inserts of a molecule table (written once: the
    gene-set join reads them twice)."""
    return cut_lineage(align.accepted(align.place_inserts(mol.select("insert"), genome_chunks(spark, folder))))


def _gene_molecules(spark: SparkSession, folder: str) -> DataFrame:
    mol, sets = molecule_gene_sets(spark, folder)
    return cut_lineage(gn.gene_molecules(mol, sets))


def cell_gene_count_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Single-gene molecules (collapsed UMIs) and reads per sample, cell and gene."""
    return gn.single_gene_counts(_gene_molecules(spark, folder)).select(
        "run_id", "sample_id", "cb", "gene_id", "umis", "reads"
    )


def shared_counts(spark: SparkSession, folder: str, method: str) -> DataFrame:
    """Gene counts per sample and cell, multi-gene molecules shared by ``method``."""
    mg = _gene_molecules(spark, folder)
    single, classes = cut_lineage(gn.single_gene_counts(mg)), cut_lineage(gn.multi_gene_classes(mg))
    return gn.distribute(single, classes, method).select(
        "run_id", "sample_id", "cb", "gene_id", "unique", "shared", "umis"
    )


def multi_gene_uniform(spark: SparkSession, folder: str) -> DataFrame:
    """Gene counts with each multi-gene molecule shared equally among its genes."""
    return shared_counts(spark, folder, "Uniform")


def multi_gene_propunique(spark: SparkSession, folder: str) -> DataFrame:
    """Gene counts with multi-gene molecules shared by the cell's single-gene counts."""
    return shared_counts(spark, folder, "PropUnique")


def multi_gene_rescue(spark: SparkSession, folder: str) -> DataFrame:
    """Gene counts with multi-gene molecules shared by single-gene plus uniform counts."""
    return shared_counts(spark, folder, "Rescue")


def multi_gene_em(spark: SparkSession, folder: str) -> DataFrame:
    """Gene counts with multi-gene molecules shared by per-cell expectation-maximisation."""
    return shared_counts(spark, folder, "EM")


def tag_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Per read and kept placement: locus count and hit number, mismatches, score,
    raw and corrected barcode and UMI, barcode read status, gene ids and names."""
    bc_read = F.concat(F.col("r1.seq"), F.col("r2.seq"))
    bc_qual = F.concat(F.col("r1.qual"), F.col("r2.qual"))
    base = inputs.clusters(spark, folder).select(
        "run_id", "read_id", bc_read.alias("sS"), bc_qual.alias("sQ"),
        F.col("r3.seq").alias("r3_seq"),
    )
    reads = with_insert(with_barcode(base, F.col("sS")), "r3_seq")
    often = frequent_keys(reads, "insert")
    reads = distinct_clusters(reads, reads.columns)
    mapping = inputs.cb_mapping(spark, folder)
    reads = inputs.barcode_outcomes(reads, mapping)
    placed = kept_placements(spark, folder)
    sets = gn.insert_genes(placed, catalogue_genes(spark, folder))
    hits = spread_join(reads, placed.join(sets, "insert", "left"), "insert", shares=often)
    w = Window.partitionBy("read_id").orderBy("chrom", "start", "strand")
    return hits.select(
        "run_id", "read_id", "chrom", "start", "end", "strand",
        F.col("nh").alias("NH"),
        F.row_number().over(w).cast("int").alias("HI"),
        F.col("nm").alias("nM"),
        F.col("score").alias("AS"),
        F.col("raw_cb").alias("CR"),
        F.col("umi").alias("UR"),
        F.col("cb").alias("CB"),
        F.when(F.col("cb").isNotNull() & (F.col("bc_status") == BC_OK), F.col("umi")).alias("UB"),
        "sS", "sQ",
        F.col("status").alias("sM"),
        F.array_join("genes", ";").alias("GX"),
        F.array_join("gene_names", ";").alias("GN"),
    )


def split_by_cell(spark: SparkSession, folder: str) -> DataFrame:
    """One representative read per molecule with the molecule's genes; the rows of a cell stand together.

    ``write_cells`` stores them so that a single cell can be read alone.
    """
    mol, sets = molecule_gene_sets(spark, folder)
    cell = ["run_id", "sample_id", "cb"]
    out = spread_join(mol, sets.select("insert", "genes"), "insert", "left")
    return out.repartition(*cell).sortWithinPartitions(*cell, "insert", "umi").select(
        "run_id", "sample_id", "cb", "umi", "insert",
        F.coalesce(F.col("genes"), F.array().cast("array<string>")).alias("genes"),
        F.col("rep_read").alias("read_id"), "reads",
    )


def write_cells(reads: DataFrame, table: str, path: str, buckets: int = CELL_BUCKETS) -> None:
    """Store the rows of :func:`split_by_cell` as the table ``table`` in the folder ``path``, bucketed by cell barcode.

    A query for one barcode (``cb = '...'``) opens the files of one bucket only.
    """
    (
        reads.repartition(buckets, "cb")
        .write.format("parquet")
        .option("path", path)
        .bucketBy(buckets, "cb")
        .sortBy("cb", "run_id", "sample_id")
        .saveAsTable(table)
    )


def mature_molecules(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Molecules with the mature miRNAs their inserts lie in, the inserts' placements, and the padded intervals.

    A mature miRNA with several precursors is one feature under its accession.
    """
    mature = cat.mature_level(cat.mirgenedb_genes(_gff3(spark, folder, "mirgenedb")))
    genes = gn.gene_rows(mature).withColumn("gene_id", cat.original_accession(F.col("gene_id")))
    genes = cut_lineage(genes)
    mol = cut_lineage(molecule_reads(spark, folder))
    placed = placements_of(spark, folder, mol)
    return gn.gene_molecules(mol, gn.insert_genes(placed, genes, contained=True)), placed, genes


def mature_mirna_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cell by mature-miRNA molecules for inserts lying inside padded intervals of one mature miRNA."""
    mg, _, _ = mature_molecules(spark, folder)
    return gn.single_gene_counts(mg).select(
        "run_id", "sample_id", "cb", F.col("gene_id").alias("mirna_id"), "umis", "reads"
    )


def isomir_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The molecules of ``mature_mirna_counts`` by how far their reads start and end from the annotated ends."""
    mg, placed, genes = mature_molecules(spark, folder)
    return gn.isomir_counts(mg, gn.end_offsets(placed, genes, cat.MATURE_PAD)).select(
        "run_id", "sample_id", "cb", F.col("gene_id").alias("mirna_id"), "offset5", "offset3", "umis", "reads"
    )


def trna_fragment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cell by tRNA-fragment molecules: which end of which tRNA the reads of each cell lie in."""
    mol = cut_lineage(molecule_reads(spark, folder))
    parts = cat.trna_parts(_gff3(spark, folder, "dashr"))
    return gn.fragment_counts(mol, gn.trna_fragments(placements_of(spark, folder, mol), parts))


def called_cells(mol: DataFrame) -> DataFrame:
    """The barcodes of a molecule table that are called as cells."""
    return q.called_cells(q.cell_totals(q.sequence_counts(mol))).select(*gn.CELL)


def sample_marker_genes(spark: SparkSession, folder: str) -> DataFrame:
    """How well each gene tells the cells of a sample from those of its run's other samples."""
    mol, sets = molecule_gene_sets(spark, folder)
    return gn.marker_scores(gn.single_gene_counts(gn.gene_molecules(mol, sets)), called_cells(mol))


def export_cell_fastqs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the placed reads of each called cell, one for each molecule, to a FASTQ file of its own.

    Files are ``<out>/fastq/<run>/<sample>/<barcode>.fastq.gz``; the returned manifest of
    records, and of the reads they stand for, is in ``<out>/manifest``. Without ``out`` they
    go to a new folder beside the session's checkpoints. The files are read back, and a
    record too many or too few fails the job.
    """
    out = (out or f"{ensure_checkpoint_dir(spark)}/cells-{uuid.uuid4().hex}").rstrip("/")
    mol = cut_lineage(molecule_reads(spark, folder))
    mol = cut_lineage(mol.join(called_cells(mol), gn.CELL, "left_semi"))
    placed = placements_of(spark, folder, mol).select("insert").distinct()
    molecules = q.with_molecule(cut_lineage(spread_join(mol, placed, "insert", "left_semi")))
    chosen = cut_lineage(
        molecules.groupBy(*q.KEYS, "molecule").agg(F.min("rep_read").alias("read_id"), F.sum("reads").alias("reads"))
    )
    quals = trimmed_reads(spark, folder, quals=True).select("read_id", "insert_qual")
    text = F.concat_ws("\n", F.concat(F.lit("@"), "read_id"), "insert", F.lit("+"), "insert_qual")
    named = chosen.withColumn("file", F.concat("cb", F.lit(".fastq.gz"))).join(quals, "read_id")
    names = ["run_id", "sample_id", "file"]
    publish_small_files(named.select(*names, "read_id", text.alias("text")), names, ["read_id"], f"{out}/fastq")

    manifest = chosen.groupBy(*gn.CELL).agg(F.count(F.lit(1)).alias("records"), F.sum("reads").alias("reads"))
    manifest.write.mode("overwrite").parquet(f"{out}/manifest")
    manifest = spark.read.parquet(f"{out}/manifest")
    if not manifest.isEmpty():
        target = F.concat(F.concat_ws("/", safe_name(F.col("run_id")), safe_name(F.col("sample_id")), "cb"), F.lit(".fastq.gz"))
        expected = manifest.select(target.alias("target"), "records")
        below = F.array_join(F.slice(F.split("path", "/"), -3, 3), "/")
        found = read_fastq_files(spark, f"{out}/fastq").groupBy(below.alias("target")).agg(F.count(F.lit(1)).alias("records"))
        wrong = cut_lineage(expected.exceptAll(found).union(found.exceptAll(expected))).first()
        if wrong:
            raise ValueError(f"exported file {wrong.target} does not hold the molecules of its cell")
    return manifest


def sample_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Reads of each sample and insert that is long enough to be placed."""
    reads = inputs.assigned_reads(spark, folder).filter(
        (F.col("sample_id") != UNDETERMINED) & (F.col("insert_len") >= MIN_INSERT)
    )
    return cut_lineage(reads.groupBy("run_id", "sample_id", "insert").agg(F.count(F.lit(1)).alias("reads")))


def coverage_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of constant read depth of every sample on each strand of the genome."""
    counts = sample_inserts(spark, folder)
    spans = placements_of(spark, folder, counts).join(counts.withColumnRenamed("reads", "n"), "insert")
    return depth_stretches(spans, ["run_id", "sample_id", "chrom", "strand"])


def write_coverage_tracks(spark: SparkSession, folder: str, out: str) -> None:
    """Write the coverage as ``<out>/<run>/<sample>/plus.bedgraph.gz`` and ``minus.bedgraph.gz``."""
    strand = F.when(F.col("strand") == "+", "plus").otherwise("minus")
    # Track files count bases from 0 and name the one after the last.
    text = F.concat_ws("\t", "chrom", (F.col("start") - 1).cast("string"), F.col("end").cast("string"), F.col("depth").cast("string"))
    lines = coverage_tracks(spark, folder).withColumns({"file": F.concat(strand, F.lit(".bedgraph.gz")), "text": text})
    publish_files(lines, ["run_id", "sample_id", "file"], ["chrom", "start"], out)


def unannotated_loci(spark: SparkSession, folder: str) -> DataFrame:
    """Expressed loci outside all genes: merged placements of the reads that hit no gene, over all runs."""
    counts = sample_inserts(spark, folder)
    placed = placements_of(spark, folder, counts)
    genes = gn.insert_genes(placed, catalogue_genes(spark, folder))
    free = cut_lineage(placed.join(genes.filter(F.size("genes") == 0), "insert", "left_semi"))
    where = ["chrom", "strand"]
    located = free.join(intervals.merged_spans(free, where), [*where, "start"])
    # An insert with several placements in a locus counts once there.
    once = located.groupBy(*where, "span_start", "insert").agg(F.max("end").alias("end"))
    return once.join(counts, "insert").groupBy(*where, F.col("span_start").alias("start")).agg(
        F.max("end").alias("end"),
        F.count_distinct("insert").alias("inserts"),
        F.sum("reads").alias("reads"),
        F.count_distinct("run_id", "sample_id").alias("samples"),
    )


def count_by_biotype_round(spark: SparkSession, folder: str) -> DataFrame:
    """Molecules per cell and assignment round: small-RNA genes first, then long-RNA exons,
    then long-RNA gene bodies."""
    catalogue = merged_catalogue(spark, folder)
    feats = catalogue.withColumn(
        "assignation_round",
        F.when(cat.in_list(F.col("gene_biotype"), cat.SMALL_BIOTYPES), "small").otherwise("long"),
    )
    small = feats.filter((F.col("assignation_round") == "small") & (F.col("type") == "gene"))
    long_exon = feats.filter((F.col("assignation_round") == "long") & (F.col("type") == "exon"))
    long_gene = feats.filter((F.col("assignation_round") == "long") & (F.col("type") == "gene"))
    mol = cut_lineage(molecule_reads(spark, folder))
    placed = placements_of(spark, folder, mol)
    per_round = []
    for order, (name, rows) in enumerate(
        [("small", small), ("long_exon", long_exon), ("long_gene", long_gene)]
    ):
        s = gn.insert_genes(placed, rows.select(
            "gene_id", "gene_name", "gene_biotype", "chrom", "start", "end", "strand"
        )).filter(F.size("genes") > 0)
        per_round.append(s.withColumn("round", F.lit(name)).withColumn("_o", F.lit(order)))
    allr = per_round[0].unionByName(per_round[1]).unionByName(per_round[2])
    first = Window.partitionBy("insert").orderBy("_o")
    chosen = allr.withColumn("_r", F.row_number().over(first)).filter("_r = 1").select(
        "insert", "round", "genes"
    )
    return gn.round_counts(mol, chosen)
