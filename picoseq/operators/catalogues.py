"""Gene catalogue conversion into one gene / transcript / exon layout and their merge.

Each converter takes parsed rows (``sources.annotation``) carrying
``line_no`` and returns the common ``features`` layout plus ``line_no`` and
``copy`` (the copy number of a row repeated into several levels), so the
input order survives as ``(line_no, copy)``. Order-dependent steps (unique
names, fill-down) use the bucketed operators in ``operators.ordering``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from picoseq.operators import intervals
from picoseq.operators.ordering import fill_down, genomic_order, make_unique
from picoseq.session import cut_lineage
from picoseq.sources.annotation import attr_all, attr_first, attr_last

FEATURE_COLS = [
    "chrom", "source", "type", "start", "end", "score", "strand", "phase",
    "gene_id", "gene_name", "gene_biotype",
    "transcript_id", "transcript_name", "transcript_biotype", "exon_id",
]

# Gene biotypes assigned in the small-RNA round of read assignment.
SMALL_BIOTYPES = [
    "miRNA", "misc_RNA", "Mt_rRNA", "Mt_tRNA", "piRNA", "pre_miRNA", "ribozyme",
    "rRNA", "rRNA_pseudogene", "scaRNA", "scRNA", "siRNA", "snoRNA", "snRNA",
    "sRNA", "tRF", "tRF3", "tRF5", "tRNA", "vault_RNA", "Y_RNA",
]
# GENCODE rows dropped by tag and by gene biotype.
GENCODE_DROP_TAGS = ["readthrough_transcript", "PAR"]
GENCODE_DROP_BIOTYPES = ["miRNA", "artifact", "TEC"]
# Source labels written into the merged catalogue.
MIRBASE_SOURCE = "mirbase_v22.1"
MIRGENEDB_SOURCE = "mirgenedb_v2.1"
DASHR_SOURCE = "dashr_v2"
MATURE_PAD = 3


def in_list(c: Column, values: list[str]) -> Column:
    """Membership that is false, not null, for a null value: a null is in no list."""
    return F.coalesce(c.isin(*values), F.lit(False))


def matches(c: Column, pattern: str) -> Column:
    """Regex test that is false for a null value."""
    return F.coalesce(c.rlike(pattern), F.lit(False))


def filter_features(
    df: DataFrame, col: str, keep: list[str] | None = None, drop: list[str] | None = None
) -> DataFrame:
    """Keep rows whose ``col`` is in ``keep`` and drop rows whose value is in ``drop``.

    A null is in no list, so a drop list keeps null rows and a keep list drops them.
    """
    if keep is not None:
        df = df.filter(in_list(F.col(col), keep))
    if drop is not None:
        df = df.filter(~in_list(F.col(col), drop))
    return df


def replace_rows(df: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in ``changed``, plus the changed rows."""
    return df.join(changed.select(key), key, "left_anti").unionByName(changed, allowMissingColumns=True)


def expand_rows(df: DataFrame, n: Column) -> DataFrame:
    """Repeat each row ``n`` times in place; ``copy`` (0-based) numbers the copies."""
    return df.select("*", F.posexplode(F.array_repeat(F.lit(0), n.cast("int"))).alias("copy", "_z")).drop("_z")


def pad_intervals(df: DataFrame, n: int = MATURE_PAD) -> DataFrame:
    """Widen intervals by ``n`` bases on both ends (a start may fall below 1)."""
    return df.withColumns({"start": F.col("start") - n, "end": F.col("end") + n})


def conform(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Select the features layout (missing columns as typed nulls) plus ``extra``."""
    types = {"start": "long", "end": "long", "score": "double", "phase": "int"}
    cols = []
    for c in FEATURE_COLS:
        if c in df.columns:
            cols.append(F.col(c).cast(types.get(c, "string")).alias(c))
        else:
            cols.append(F.lit(None).cast(types.get(c, "string")).alias(c))
    return df.select(*(extra or []), *cols)


def drop_unplaced(df: DataFrame, chrom: str = "chrom") -> DataFrame:
    """Drop rows on unplaced sequences: a name holding '_', a null name or 'Unknown'."""
    c = F.col(chrom)
    return df.filter(c.isNotNull() & ~c.contains("_") & (c != "Unknown"))


# --- miRBase ---------------------------------------------------------------

def mirbase_rows(raw: DataFrame) -> DataFrame:
    """miRBase lines with the attributes that name them."""
    return raw.select(
        "line_no", "chrom", "type", "start", "end", "score", "strand", "phase",
        attr_first("ID").alias("ID"), attr_first("Name").alias("Name"),
        attr_first("Derives_from").alias("Derives_from"),
    )


def mirbase_precursors(rows: DataFrame) -> DataFrame:
    """Precursor lines, their repeated ids and names made unique among themselves."""
    own = make_unique(rows.filter(F.col("type") == "miRNA_primary_transcript"), "ID", "_", "line_no")
    return make_unique(own, "Name", "-", "line_no")


def mirbase_named(raw: DataFrame) -> DataFrame:
    """All miRBase lines under unique names."""
    rows = mirbase_rows(raw)
    return make_unique(replace_rows(rows, mirbase_precursors(rows), "line_no"), "Name", "_", "line_no")


def mirbase_mature(raw: DataFrame, pad: int = MATURE_PAD) -> DataFrame:
    """Each mature miRNA as a padded gene, transcript and exon of its own.

    A mature miRNA with several precursors keeps its id at each locus.
    """
    levels = F.array(F.lit("gene"), F.lit("transcript"), F.lit("exon"))
    mature = pad_intervals(mirbase_named(raw).filter(F.col("type") == "miRNA"), pad).withColumn("type", F.explode(levels))
    inner = F.col("type") != "gene"
    out = mature.withColumns(
        {
            "source": F.lit(MIRBASE_SOURCE),
            "gene_id": F.col("ID"),
            "gene_name": F.col("Name"),
            "gene_biotype": F.lit("mature_miRNA"),
            "transcript_id": F.when(inner, F.concat("ID", F.lit(".t"))),
            "transcript_name": F.when(inner, F.concat("Name", F.lit("t"))),
            "transcript_biotype": F.lit("miRNA"),
            "exon_id": F.when(F.col("type") == "exon", F.concat("ID", F.lit(".e"))),
        }
    )
    return conform(out, ["line_no"])


def mirbase_genes(raw: DataFrame) -> DataFrame:
    """Precursors become gene rows; each mature miRNA a transcript and an exon row."""
    rows = expand_rows(mirbase_named(raw), F.when(F.col("type") == "miRNA", 2).otherwise(1))
    mature = matches(F.col("ID"), "MIM")
    mir_name = matches(F.col("Name"), "-miR-") | matches(F.col("Name"), "-let-.*[0-9]p")
    level = (
        F.when(F.col("type") == "miRNA_primary_transcript", "gene")
        .when(F.col("copy") == 1, "exon")
        .otherwise("transcript")
    )
    out = rows.withColumns(
        {
            "type": level,
            "source": F.lit(MIRBASE_SOURCE),
            "gene_id": F.when(mature, F.col("Derives_from")).otherwise(F.col("ID")),
            "gene_name": F.when(~mir_name, F.col("Name")),
            "gene_biotype": F.lit("pre_miRNA"),
            "transcript_id": F.when(mature, F.col("ID")),
            "transcript_name": F.when(mir_name, F.col("Name")),
        }
    )
    out = out.withColumns(
        {
            "transcript_biotype": F.when(F.col("type") != "gene", F.lit("miRNA")),
            "exon_id": F.when(F.col("type") == "exon", F.concat(F.col("transcript_id"), F.lit(".e"))),
            "_ord": F.col("line_no") * 4 + F.col("copy"),
        }
    )
    out = fill_down(out, "_ord", ["gene_name"])
    return conform(out, ["line_no", "copy"])


# --- MirGeneDB -------------------------------------------------------------

def mirgenedb_aliases(raw: DataFrame) -> DataFrame:
    """One row per Alias item of each row, numbered from 1 in written order (rows without Alias vanish)."""
    return raw.select(
        "*",
        attr_first("ID").alias("ID"),
        F.posexplode(attr_all("Alias")).alias("position", "Alias"),
    ).withColumn("position", (F.col("position") + 1).cast("int"))


def mirgenedb_genes(raw: DataFrame) -> DataFrame:
    """Precursors -> gene rows, arms -> transcript and exon rows, ids from unique aliases."""
    rows = cut_lineage(mirgenedb_aliases(raw))
    # Lines are spaced by the longest alias list, so aliases never reach the next line.
    longest = rows.agg(F.max("position")).first()[0] or 0
    rows = rows.withColumn("_aord", F.col("line_no") * (longest + 1) + F.col("position"))
    rows = make_unique(rows, "Alias", ".", "_aord")
    rows = expand_rows(rows, F.when(F.col("type") == "miRNA", 2).otherwise(1))
    mature_alias = matches(F.col("Alias"), "MIM")
    pre = matches(F.col("ID"), "_pre")
    level = (
        F.when(F.col("type") == "pre_miRNA", "gene")
        .when(F.col("copy") == 1, "exon")
        .otherwise("transcript")
    )
    out = rows.withColumns(
        {
            "type": level,
            "source": F.lit(MIRGENEDB_SOURCE),
            "gene_id": F.when(~mature_alias, F.col("Alias")),
            "gene_name": F.when(pre, F.col("ID")),
            "gene_biotype": F.lit("pre_miRNA"),
            "transcript_id": F.when(mature_alias, F.col("Alias")),
            "transcript_biotype": F.lit("miRNA"),
            "transcript_name": F.when(~pre, F.col("ID")),
        }
    )
    out = out.withColumns(
        {
            "exon_id": F.when(F.col("type") == "exon", F.concat(F.col("transcript_id"), F.lit(".e"))),
            "_ord": F.col("_aord") * 4 + F.col("copy"),
        }
    )
    out = fill_down(out, "_ord", ["gene_id", "gene_name"])
    return conform(out, ["line_no", "position", "copy"])


def original_accession(alias: Column) -> Column:
    """The accession of a mature miRNA without the number that told its copies apart."""
    return F.regexp_replace(alias, r"\.[0-9]+$", "")


def mature_level(genes: DataFrame, pad: int = MATURE_PAD) -> DataFrame:
    """Promote each mature miRNA to a padded gene of its own.

    Rows with a transcript id are kept; each transcript row yields a gene row
    and a transcript row, the exon row stays. The gene takes the old
    transcript id and name; non-gene rows get ``.t`` on the id and ``t`` on the
    name. All rows are padded by ``pad`` bases.
    """
    src = genes.filter(F.col("transcript_id").isNotNull()).withColumnRenamed("copy", "_src_copy")
    rows = expand_rows(src, F.when(F.col("exon_id").isNull(), 2).otherwise(1))
    level = F.when(F.col("type") == "exon", "exon").when(F.col("copy") == 0, "gene").otherwise("transcript")
    out = rows.withColumns(
        {
            "type": level,
            "gene_id": F.col("transcript_id"),
            "gene_name": F.col("transcript_name"),
            "gene_biotype": F.lit("mature_miRNA"),
        }
    )
    gene_row = F.col("type") == "gene"
    out = out.withColumns(
        {
            "transcript_id": F.when(~gene_row, F.concat(F.col("transcript_id"), F.lit(".t"))),
            "transcript_name": F.when(~gene_row, F.concat(F.col("transcript_name"), F.lit("t"))),
        }
    )
    out = pad_intervals(out, pad)
    extra = [c for c in ("line_no", "position") if c in out.columns]
    return conform(out.withColumn("copy", F.col("_src_copy") * 2 + F.col("copy")), extra + ["copy"])


# --- DASHR -----------------------------------------------------------------

def trna_gene_id(id_col: Column) -> Column:
    """tRNA gene id: the ID without a trailing '-tRF5' or '-tRF3'."""
    return F.regexp_replace(id_col, "-tRF[35]$", "")


# Parts of a tRNA. A read inside several is named after the first of them.
TRNA_PARTS = ["tRF5", "tRF3", "tRNA"]


def trna_parts(raw: DataFrame) -> DataFrame:
    """Bodies and fragments of tRNAs on placed chromosomes: ``trna``, ``part`` and position.

    Copies of a tRNA share its name, the first three parts of their IDs.
    """
    name = F.array_join(F.slice(F.split(attr_first("ID"), "-"), 1, 3), "-")
    parts = raw.filter(in_list(F.col("type"), TRNA_PARTS) & ~F.contains("chrom", F.lit("_")))
    return parts.select(name.alias("trna"), F.col("type").alias("part"), "chrom", "start", "end", "strand").filter(
        F.col("trna").isNotNull()
    )


def dashr_trna(raw: DataFrame) -> DataFrame:
    """tRNA bodies and fragments -> one gene and three transcript/exon pairs per tRNA.

    The 5' fragment row yields the gene row too; the gene spans the least start
    and greatest end of the tRNA's rows on its chromosome and strand. Levels are
    decided by type, not by the row's position in the file.
    """
    rows = drop_unplaced(raw).filter(F.col("type").isin("tRF5", "tRNA", "tRF3"))
    rows = rows.select(
        "line_no", "chrom", "type", "start", "end", "strand",
        attr_first("ID").alias("ID"),
    ).withColumn("gene_id", trna_gene_id(F.col("ID")))
    rows = expand_rows(rows, F.when(F.col("type") == "tRF5", 3).otherwise(2))
    span = rows.groupBy("gene_id", "chrom", "strand").agg(
        F.min("start").alias("_gs"), F.max("end").alias("_ge")
    )
    five = F.col("type") == "tRF5"
    level = (
        F.when(five & (F.col("copy") == 0), "gene")
        .when(five & (F.col("copy") == 1), "transcript")
        .when(five, "exon")
        .when(F.col("copy") == 0, "transcript")
        .otherwise("exon")
    )
    out = rows.join(span, ["gene_id", "chrom", "strand"]).withColumn("type", level)
    gene_row = F.col("type") == "gene"
    out = out.withColumns(
        {
            "start": F.when(gene_row, F.col("_gs")).otherwise(F.col("start")),
            "end": F.when(gene_row, F.col("_ge")).otherwise(F.col("end")),
            "source": F.lit(DASHR_SOURCE),
            "gene_name": F.col("gene_id"),
            "gene_biotype": F.lit("tRNA"),
            "transcript_id": F.when(~gene_row, F.col("ID")),
            "transcript_biotype": F.when(~gene_row, F.lit("tRNA")),
            "transcript_name": F.when(~gene_row, F.col("ID")),
            "exon_id": F.when(F.col("type") == "exon", F.concat(F.col("ID"), F.lit(".e"))),
        }
    )
    return conform(out, ["line_no", "copy"])


def trna_spans(raw: DataFrame) -> DataFrame:
    """Per tRNA gene, chromosome and strand: least start, greatest end and row count."""
    rows = drop_unplaced(raw).filter(F.col("type").isin("tRF5", "tRNA", "tRF3"))
    return rows.groupBy(
        trna_gene_id(attr_first("ID")).alias("gene_id"), "chrom", "strand"
    ).agg(F.min("start").alias("start"), F.max("end").alias("end"), F.count(F.lit(1)).alias("rows"))


def pirna_rows(raw: DataFrame) -> DataFrame:
    """piRNA lines on placed sequences, repeated IDs and accessions made unique."""
    rows = drop_unplaced(raw).filter(F.col("type") == "piRNA").select(
        "line_no", "chrom", "start", "end", "strand",
        attr_first("ID").alias("ID"), attr_first("ncbiAccession").alias("acc"),
    )
    return make_unique(make_unique(rows, "ID", "_", "line_no"), "acc", "_", "line_no")


def pirna_name(id_col: Column) -> Column:
    return F.regexp_replace(id_col, "piR", "pir")


def dashr_pirna(raw: DataFrame, transcript_biotype: str = "tRNA") -> DataFrame:
    """Each piRNA -> gene, transcript and exon rows keyed by its (made unique) accession.

    The transcript biotype defaults to the value the original conversion
    writes for piRNA transcripts; pass 'piRNA' to correct it.
    """
    rows = expand_rows(pirna_rows(raw), F.lit(3))
    level = F.element_at(F.array(F.lit("gene"), F.lit("transcript"), F.lit("exon")), F.col("copy") + 1)
    out = rows.withColumn("type", level)
    gene_row = F.col("type") == "gene"
    out = out.withColumns(
        {
            "source": F.lit(DASHR_SOURCE),
            "gene_id": F.col("acc"),
            "gene_name": pirna_name(F.col("ID")),
            "gene_biotype": F.lit("piRNA"),
            "transcript_id": F.when(~gene_row, F.concat(F.col("acc"), F.lit(".t"))),
            "transcript_biotype": F.when(~gene_row, F.lit(transcript_biotype)),
            "transcript_name": F.when(~gene_row, F.col("ID")),
            "exon_id": F.when(F.col("type") == "exon", F.concat(F.col("acc"), F.lit(".e"))),
        }
    )
    return conform(out, ["line_no", "copy"])


def dashr_genes(raw: DataFrame) -> DataFrame:
    """The DASHR catalogue: piRNA rows, then tRNA rows (``part`` 0 and 1 keep that order)."""
    return dashr_pirna(raw).withColumn("part", F.lit(0)).unionByName(
        dashr_trna(raw).withColumn("part", F.lit(1))
    )


# --- GENCODE ---------------------------------------------------------------

def gencode_tags(raw: DataFrame) -> DataFrame:
    """Each row's tag: the value of its last 'tag' attribute, null without one."""
    return raw.withColumn("tag", attr_last("tag"))


def gencode_clean(raw: DataFrame) -> DataFrame:
    """Drop readthrough and PAR rows and unwanted biotypes; rename types to biotypes.

    A null tag or biotype is in no list, so untagged rows and rows without a
    gene type stay.
    """
    rows = filter_features(gencode_tags(raw), "tag", drop=GENCODE_DROP_TAGS)
    rows = rows.withColumns(
        {
            "gene_id": attr_first("gene_id"),
            "gene_name": attr_first("gene_name"),
            "gene_biotype": attr_first("gene_type"),
            "transcript_id": attr_first("transcript_id"),
            "transcript_name": attr_first("transcript_name"),
            "transcript_biotype": attr_first("transcript_type"),
            "exon_id": attr_first("exon_id"),
        }
    )
    return conform(filter_features(rows, "gene_biotype", drop=GENCODE_DROP_BIOTYPES), ["line_no"])


# --- RefSeq ----------------------------------------------------------------

def chromosome_lookup(raw: DataFrame) -> DataFrame:
    """Distinct (accession, chromosome) from rows carrying a 'chromosome' attribute."""
    return (
        raw.select(F.col("chrom").alias("accession"), attr_first("chromosome").alias("chromosome"))
        .filter(F.col("chromosome").isNotNull())
        .distinct()
    )


def map_chromosomes(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join from accession to chromosome; ``chrom`` becomes 'chr' + chromosome (null when unmatched).

    The lookup has one row per sequence of the assembly.
    """
    joined = df.withColumnRenamed("chrom", "accession").join(lookup, "accession", "left")
    return joined.withColumn("chrom", F.concat(F.lit("chr"), F.col("chromosome")))


def refseq_rrna_genes(raw: DataFrame) -> DataFrame:
    """Curated rRNA gene rows with chr-style names; unmapped or 'Unknown' sequences dropped."""
    genes = raw.filter(
        (F.col("type") == "gene")
        & (attr_first("gene_biotype") == "rRNA")
        & (F.col("source") == "BestRefSeq")
    )
    mapped = map_chromosomes(genes, chromosome_lookup(raw))
    return mapped.filter(F.col("chromosome").isNotNull() & (F.col("chromosome") != "Unknown"))


def refseq_rrna(raw: DataFrame) -> DataFrame:
    """rRNA genes -> gene, transcript and exon rows; ids from the first Dbxref entry."""
    genes = refseq_rrna_genes(raw).withColumns(
        {
            "gene_id": F.regexp_replace(attr_first("Dbxref"), "GeneID:", ""),
            "gene_name": attr_first("gene"),
            "gene_biotype": attr_first("gene_biotype"),
        }
    )
    rows = expand_rows(genes, F.lit(3))
    level = F.element_at(F.array(F.lit("gene"), F.lit("transcript"), F.lit("exon")), F.col("copy") + 1)
    out = rows.withColumn("type", level)
    gene_row = F.col("type") == "gene"
    out = out.withColumns(
        {
            "transcript_id": F.when(~gene_row, F.concat(F.col("gene_id"), F.lit(".t"))),
            "transcript_biotype": F.when(~gene_row, F.col("gene_biotype")),
            "transcript_name": F.when(~gene_row, F.col("gene_name")),
        }
    ).withColumn(
        "exon_id", F.when(F.col("type") == "exon", F.concat(F.col("transcript_id"), F.lit(".e")))
    )
    return conform(out.withColumns({"score": F.lit(None), "phase": F.lit(None)}), ["line_no", "copy"])


# --- merge -----------------------------------------------------------------

def combine_annotations(
    mirbase: DataFrame, dashr: DataFrame, gencode: DataFrame, refseq: DataFrame
) -> DataFrame:
    """One catalogue: miRBase, DASHR, GENCODE rows not shadowed by RefSeq rRNA, RefSeq rRNA.

    GENCODE rows overlapping an rRNA row, and rows overlapping those, are
    removed (two hops). The result carries ``source_rank``, ``line_no``,
    ``part`` and ``copy`` so that ``sort_genomic`` can keep input order on ties.
    """
    g = gencode.withColumn("_key", F.col("line_no"))
    kept = intervals.remove_shadowed(g, refseq, "_key").drop("_key")
    parts = [
        conform(mirbase.withColumn("part", F.lit(0)), ["line_no", "part", "copy"]).withColumn("source_rank", F.lit(0)),
        conform(dashr, ["line_no", "part", "copy"]).withColumn("source_rank", F.lit(1)),
        conform(kept.withColumns({"part": F.lit(0), "copy": F.lit(0)}), ["line_no", "part", "copy"]).withColumn("source_rank", F.lit(2)),
        conform(refseq.withColumn("part", F.lit(0)), ["line_no", "part", "copy"]).withColumn("source_rank", F.lit(3)),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


GENE_LOCUS = ["gene_id", "chrom", "start", "end", "strand"]


def gene_loci(mirbase: DataFrame, dashr: DataFrame, gencode: DataFrame, refseq: DataFrame) -> DataFrame:
    """The genes of the merged catalogue, one row per locus, from the parsed source catalogues.

    The same genes as the gene rows of ``combine_annotations``, without building
    its transcripts and exons. Names are those of the sources; should a locus be
    listed under several names or biotypes, the least is kept.
    """
    rrna = refseq_rrna(refseq).filter(F.col("type") == "gene")
    kept = intervals.remove_shadowed(gencode_clean(gencode), rrna, "line_no")
    named = [
        mirbase_precursors(mirbase_rows(mirbase)).withColumns(
            {"gene_id": F.col("ID"), "gene_name": F.col("Name"), "gene_biotype": F.lit("pre_miRNA")}
        ),
        trna_spans(dashr).withColumns({"gene_name": F.col("gene_id"), "gene_biotype": F.lit("tRNA")}),
        pirna_rows(dashr).withColumns(
            {"gene_id": F.col("acc"), "gene_name": pirna_name(F.col("ID")), "gene_biotype": F.lit("piRNA")}
        ),
        rrna,
        kept.filter(F.col("type") == "gene"),
    ]
    every = reduce(DataFrame.unionByName, [rows.select(*GENE_LOCUS, "gene_name", "gene_biotype") for rows in named])
    return every.filter(F.col("gene_id").isNotNull()).groupBy(*GENE_LOCUS).agg(
        F.min("gene_name").alias("gene_name"), F.min("gene_biotype").alias("gene_biotype")
    )


def sort_genomic(df: DataFrame) -> DataFrame:
    """Natural chromosome order, then strand, start, end; ties keep input order."""
    tie = [c for c in ("source_rank", "part", "line_no", "copy") if c in df.columns]
    return df.orderBy(*genomic_order(), *[F.col(c) for c in tie])


def tally(df: DataFrame, col: str = "gene_biotype") -> DataFrame:
    """Row count per value of ``col`` (null is its own group)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))


def biotype_rounds(df: DataFrame, col: str = "gene_biotype", small: list[str] | None = None) -> DataFrame:
    """Each biotype present, 'small' when in the small-RNA list, else 'long' (null included)."""
    small = small or SMALL_BIOTYPES
    return df.select(F.col(col).alias("biotype")).distinct().withColumn(
        "assignation_round", F.when(in_list(F.col("biotype"), small), "small").otherwise("long")
    )
