"""Annotation jobs: scan the catalogues, convert, compare intervals, merge and write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picoseq.operators import catalogues as cat
from picoseq.operators import intervals
from picoseq.operators.ordering import genomic_order, make_unique, with_row_id
from picoseq.plans import inputs
from picoseq.plans.sql_snippets import ann_fields_sql, gff3_attr_sql, gtf_attr_sql, gtf_attrs_sql
from picoseq.sinks.gtf import gtf_text
from picoseq.sinks.versions import kept
from picoseq.sources.annotation import attr_first, catalog_lines, parse_gff3, parse_gtf

GFF3_CATALOGS = ["mirbase", "mirgenedb", "dashr", "refseq"]


def _gff3(spark: SparkSession, folder: str, *catalogs: str) -> DataFrame:
    return parse_gff3(catalog_lines(inputs.annotation_lines(spark, folder), *catalogs))


def _gtf(spark: SparkSession, folder: str) -> DataFrame:
    return parse_gtf(catalog_lines(inputs.annotation_lines(spark, folder), "gencode")).drop("catalog")


# --- scans -----------------------------------------------------------------

def parse_gff3_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The GFF3 catalogues as typed nine-field rows with ordered attribute pairs."""
    return _gff3(spark, folder, *GFF3_CATALOGS)


PARSE_GFF3_LINES_SQL = f"""
WITH {ann_fields_sql(GFF3_CATALOGS)}
SELECT catalog, line_no, chrom, source, type, start, "end", score, strand, phase,
       flatten(list_transform(list_filter(string_split(attr, ';'), lambda p: p <> ''),
           lambda p: CASE WHEN strpos(p, '=') > 0
               THEN list_transform(string_split(substr(p, strpos(p, '=') + 1), ','),
                                   lambda v: {{'key': split_part(p, '=', 1), 'value': v}})
               ELSE [{{'key': p, 'value': NULL::VARCHAR}}] END)) AS attrs
FROM rowsf
"""


def parse_gtf_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The GTF catalogue as typed nine-field rows with ordered key/value attributes."""
    return _gtf(spark, folder)


PARSE_GTF_LINES_SQL = f"""
WITH {ann_fields_sql(['gencode'])}
SELECT line_no, chrom, source, type, start, "end", score, strand, phase,
       {gtf_attrs_sql('attr')} AS attrs
FROM rowsf
"""

_GENCODE_ROWS = f"""
{ann_fields_sql(['gencode'])},
g AS (SELECT *, {gtf_attrs_sql('attr')} AS attrs FROM rowsf)"""


# --- GENCODE ---------------------------------------------------------------

def gencode_tag_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Lines kept by the tag rule (last tag not in the drop list), with their tag."""
    rows = cat.gencode_tags(_gtf(spark, folder))
    return rows.filter(~cat.in_list(F.col("tag"), cat.GENCODE_DROP_TAGS)).select("line_no", "tag")


GENCODE_TAG_FILTER_SQL = f"""
WITH {_GENCODE_ROWS},
t AS (SELECT line_no, {gtf_attr_sql('attrs', 'tag', last=True)} AS tag FROM g)
SELECT line_no, tag FROM t WHERE tag IS NULL OR tag NOT IN ('readthrough_transcript', 'PAR')
"""


def gencode_catalogue_convert(spark: SparkSession, folder: str) -> DataFrame:
    """GENCODE rows without readthrough/PAR tags or unwanted biotypes, in the common layout."""
    return cat.gencode_clean(_gtf(spark, folder))


GENCODE_CATALOGUE_CONVERT_SQL = f"""
WITH {_GENCODE_ROWS},
t AS (
    SELECT *, {gtf_attr_sql('attrs', 'tag', last=True)} AS tag,
           {gtf_attr_sql('attrs', 'gene_type')} AS gene_biotype FROM g
)
SELECT line_no, chrom, source, type, start, "end", score, strand, phase,
       {gtf_attr_sql('attrs', 'gene_id')} AS gene_id, {gtf_attr_sql('attrs', 'gene_name')} AS gene_name,
       gene_biotype, {gtf_attr_sql('attrs', 'transcript_id')} AS transcript_id,
       {gtf_attr_sql('attrs', 'transcript_name')} AS transcript_name,
       {gtf_attr_sql('attrs', 'transcript_type')} AS transcript_biotype,
       {gtf_attr_sql('attrs', 'exon_id')} AS exon_id
FROM t
WHERE (tag IS NULL OR tag NOT IN ('readthrough_transcript', 'PAR'))
  AND (gene_biotype IS NULL OR gene_biotype NOT IN ('miRNA', 'artifact', 'TEC'))
"""


def render_gtf_lines(spark: SparkSession, folder: str) -> DataFrame:
    """GENCODE rows written back as GTF text with the common attributes in fixed order."""
    rows = _gtf(spark, folder).withColumns(
        {
            "gene_id": attr_first("gene_id"),
            "gene_biotype": attr_first("gene_type"),
            "gene_name": attr_first("gene_name"),
            "transcript_id": attr_first("transcript_id"),
            "transcript_biotype": attr_first("transcript_type"),
            "transcript_name": attr_first("transcript_name"),
            "exon_id": attr_first("exon_id"),
        }
    )
    return rows.select("line_no", gtf_text().alias("text"))


_RENDER_ATTRS = [
    ("gene_id", "gene_id"), ("gene_biotype", "gene_type"), ("gene_name", "gene_name"),
    ("transcript_id", "transcript_id"), ("transcript_biotype", "transcript_type"),
    ("transcript_name", "transcript_name"), ("exon_id", "exon_id"),
]
_RENDER_PARTS = ", ".join(
    f"CASE WHEN {gtf_attr_sql('attrs', src)} IS NOT NULL THEN '{k} \"' || {gtf_attr_sql('attrs', src)} || '\";' END"
    for k, src in _RENDER_ATTRS
)
RENDER_GTF_LINES_SQL = f"""
WITH {_GENCODE_ROWS}
SELECT line_no,
       concat_ws(chr(9), chrom, source, type, start::VARCHAR, "end"::VARCHAR,
                 coalesce(score::VARCHAR, '.'), strand, coalesce(phase::VARCHAR, '.'),
                 concat_ws(' ', {_RENDER_PARTS})) AS text
FROM g
"""


def biotype_tally(spark: SparkSession, folder: str) -> DataFrame:
    """GENCODE rows per gene biotype (all feature levels; null is a group)."""
    return cat.tally(_gtf(spark, folder).withColumn("gene_biotype", attr_first("gene_type")))


BIOTYPE_TALLY_SQL = f"""
WITH {_GENCODE_ROWS}
SELECT {gtf_attr_sql('attrs', 'gene_type')} AS gene_biotype, count(*) AS rows FROM g GROUP BY 1
"""


def biotype_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Every GENCODE gene biotype classed 'small' or 'long' for round-based assignment."""
    return cat.biotype_rounds(_gtf(spark, folder).withColumn("gene_biotype", attr_first("gene_type")))


BIOTYPE_ROUNDS_SQL = f"""
WITH {_GENCODE_ROWS}
SELECT DISTINCT {gtf_attr_sql('attrs', 'gene_type')} AS biotype,
       CASE WHEN {gtf_attr_sql('attrs', 'gene_type')} IN ({", ".join(f"'{b}'" for b in cat.SMALL_BIOTYPES)})
            THEN 'small' ELSE 'long' END AS assignation_round
FROM g
"""


def genomic_sort(spark: SparkSession, folder: str) -> DataFrame:
    """The 1-based position of each GENCODE row in natural genomic order."""
    rows = _gtf(spark, folder).select(
        "line_no",
        *[k.alias(f"_k{i}") for i, k in enumerate(genomic_order())],
    )
    keys = [f"_k{i}" for i in range(5)] + ["line_no"]
    return with_row_id(rows, keys, name="rank").select("line_no", "rank")


GENOMIC_SORT_SQL = f"""
WITH {ann_fields_sql(['gencode'])},
k AS (
    SELECT line_no, chrom, start, "end",
           CASE WHEN regexp_full_match(chrom, 'chr[0-9]+') THEN TRY_CAST(substr(chrom, 4) AS BIGINT)
                WHEN chrom = 'chrX' THEN 1000000001 WHEN chrom = 'chrY' THEN 1000000002
                WHEN chrom = 'chrM' THEN 1000000003 ELSE 2000000000 END AS cr,
           CASE WHEN strand = '+' THEN 0 WHEN strand = '-' THEN 1 ELSE 2 END AS sr
    FROM rowsf
)
SELECT line_no, row_number() OVER (ORDER BY cr, chrom COLLATE "C", sr, start, "end", line_no) AS rank FROM k
"""


# --- RefSeq ----------------------------------------------------------------

def refseq_chromosome_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct accession -> chromosome pairs from the RefSeq 'chromosome' attributes."""
    return cat.chromosome_lookup(_gff3(spark, folder, "refseq"))


_REFSEQ_ROWS = f"""
{ann_fields_sql(['refseq'])},
r AS (SELECT *, {gff3_attr_sql('attr', 'chromosome')} AS chromosome FROM rowsf),
lk AS (SELECT DISTINCT chrom AS accession, chromosome FROM r WHERE chromosome IS NOT NULL)"""

REFSEQ_CHROMOSOME_LOOKUP_SQL = f"""
WITH {_REFSEQ_ROWS}
SELECT accession, chromosome FROM lk
"""


def refseq_chromosome_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Every RefSeq line with its accession renamed 'chr' + chromosome (null when unmatched)."""
    raw = _gff3(spark, folder, "refseq")
    return cat.map_chromosomes(raw, cat.chromosome_lookup(raw)).select("line_no", "accession", "chrom")


REFSEQ_CHROMOSOME_MAPPING_SQL = f"""
WITH {_REFSEQ_ROWS}
SELECT r.line_no, r.chrom AS accession, 'chr' || lk.chromosome AS chrom
FROM r LEFT JOIN lk ON r.chrom = lk.accession
"""


def refseq_rrna_catalogue_convert(spark: SparkSession, folder: str) -> DataFrame:
    """Curated RefSeq rRNA genes on named chromosomes as gene, transcript and exon rows."""
    out = cat.refseq_rrna(_gff3(spark, folder, "refseq"))
    return out.select(
        "chrom", "source", "type", "start", "end", "strand", "gene_id", "gene_name",
        "gene_biotype", "transcript_id", "transcript_name", "transcript_biotype", "exon_id",
    )


_RRNA_ROWS = f"""
{_REFSEQ_ROWS},
gn AS (
    SELECT r.*, lk.chromosome AS chr_name FROM r JOIN lk ON r.chrom = lk.accession
    WHERE r.type = 'gene' AND {gff3_attr_sql('r.attr', 'gene_biotype')} = 'rRNA'
      AND r.source = 'BestRefSeq' AND lk.chromosome <> 'Unknown'
)"""

REFSEQ_RRNA_CATALOGUE_CONVERT_SQL = f"""
WITH {_RRNA_ROWS},
lv AS (SELECT * FROM (VALUES ('gene'), ('transcript'), ('exon')) v(lvl))
SELECT 'chr' || chr_name AS chrom, source, lvl AS type, start, "end", strand,
       replace({gff3_attr_sql('attr', 'Dbxref')}, 'GeneID:', '') AS gene_id,
       {gff3_attr_sql('attr', 'gene')} AS gene_name, 'rRNA' AS gene_biotype,
       CASE WHEN lvl <> 'gene' THEN replace({gff3_attr_sql('attr', 'Dbxref')}, 'GeneID:', '') || '.t' END AS transcript_id,
       CASE WHEN lvl <> 'gene' THEN {gff3_attr_sql('attr', 'gene')} END AS transcript_name,
       CASE WHEN lvl <> 'gene' THEN 'rRNA' END AS transcript_biotype,
       CASE WHEN lvl = 'exon' THEN replace({gff3_attr_sql('attr', 'Dbxref')}, 'GeneID:', '') || '.t.e' END AS exon_id
FROM gn, lv
"""


def drop_unplaced_features(spark: SparkSession, folder: str) -> DataFrame:
    """DASHR and RefSeq lines on named sequences (RefSeq names taken from its region rows)."""
    raw = _gff3(spark, folder, "dashr", "refseq")
    dashr = raw.filter(F.col("catalog") == "dashr").select("catalog", "line_no", "chrom")
    refseq = raw.filter(F.col("catalog") == "refseq")
    regions = (
        refseq.filter(F.col("type") == "region")
        .select(F.col("chrom").alias("_acc"), attr_first("chromosome").alias("_chr"))
        .filter(F.col("_chr").isNotNull())
        .groupBy("_acc")
        .agg(F.min("_chr").alias("_chr"))
    )
    named = refseq.join(regions, F.col("chrom") == F.col("_acc"), "left").select(
        "catalog", "line_no", F.col("_chr").alias("chrom")
    )
    kept_dashr = dashr.filter(~F.coalesce(F.col("chrom").contains("_"), F.lit(False)))
    kept_refseq = named.filter(F.col("chrom").isNotNull() & (F.col("chrom") != "Unknown"))
    return kept_dashr.unionByName(kept_refseq)


DROP_UNPLACED_FEATURES_SQL = f"""
WITH {ann_fields_sql(['dashr', 'refseq'])},
reg AS (
    SELECT chrom AS acc, min({gff3_attr_sql('attr', 'chromosome')}) AS chr FROM rowsf
    WHERE catalog = 'refseq' AND type = 'region' AND {gff3_attr_sql('attr', 'chromosome')} IS NOT NULL
    GROUP BY 1
)
SELECT catalog, line_no, chrom FROM rowsf WHERE catalog = 'dashr' AND strpos(chrom, '_') = 0
UNION ALL
SELECT r.catalog, r.line_no, g.chr AS chrom FROM rowsf r LEFT JOIN reg g ON r.chrom = g.acc
WHERE r.catalog = 'refseq' AND g.chr IS NOT NULL AND g.chr <> 'Unknown'
"""


# --- intervals: GENCODE against RefSeq rRNA --------------------------------

def _gencode_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return _gtf(spark, folder).select("line_no", "chrom", "start", "end", "strand")


def _rrna_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return cat.refseq_rrna_genes(_gff3(spark, folder, "refseq")).select(
        "line_no", "chrom", "start", "end", "strand"
    )


def overlapping_features(spark: SparkSession, folder: str) -> DataFrame:
    """GENCODE lines overlapping a curated rRNA gene on a compatible strand."""
    a = _gencode_intervals(spark, folder)
    return intervals.overlapping(a, _rrna_intervals(spark, folder), "line_no").select("line_no")


def non_overlapping_features(spark: SparkSession, folder: str) -> DataFrame:
    """GENCODE lines overlapping no curated rRNA gene."""
    a = _gencode_intervals(spark, folder)
    return intervals.non_overlapping(a, _rrna_intervals(spark, folder), "line_no").select("line_no")


def remove_shadowed_features(spark: SparkSession, folder: str) -> DataFrame:
    """GENCODE lines left after removing rRNA overlaps and their neighbours (two hops)."""
    a = _gencode_intervals(spark, folder)
    return intervals.remove_shadowed(a, _rrna_intervals(spark, folder), "line_no").select("line_no")


def feature_overlap_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every overlapping (GENCODE line, rRNA line) pair once, with the shared length."""
    a = _gencode_intervals(spark, folder).select(*[F.col(c).alias("a_" + c) for c in ["line_no", "chrom", "start", "end", "strand"]])
    b = _rrna_intervals(spark, folder).select(*[F.col(c).alias("b_" + c) for c in ["line_no", "chrom", "start", "end", "strand"]])
    return intervals.overlap_join(a, b).select("a_line_no", "b_line_no", "shared")


_OVERLAP_BASE = f"""
{ann_fields_sql(['gencode', 'refseq'])},
a AS (SELECT line_no, chrom, start, "end", strand FROM rowsf WHERE catalog = 'gencode'),
rr AS (SELECT *, {gff3_attr_sql('attr', 'chromosome')} AS chromosome FROM rowsf WHERE catalog = 'refseq'),
lk AS (SELECT DISTINCT chrom AS accession, chromosome FROM rr WHERE chromosome IS NOT NULL),
b AS (
    SELECT r.line_no, 'chr' || lk.chromosome AS chrom, r.start, r."end", r.strand
    FROM rr r JOIN lk ON r.chrom = lk.accession
    WHERE r.type = 'gene' AND {gff3_attr_sql('r.attr', 'gene_biotype')} = 'rRNA'
      AND r.source = 'BestRefSeq' AND lk.chromosome <> 'Unknown'
),
pairs AS (
    SELECT a.line_no AS a_line_no, b.line_no AS b_line_no,
           least(a."end", b."end") - greatest(a.start, b.start) + 1 AS shared
    FROM a JOIN b ON a.chrom = b.chrom AND a.start <= b."end" AND b.start <= a."end"
     AND (a.strand = b.strand OR a.strand IS NULL OR b.strand IS NULL
          OR a.strand IN ('.', '*') OR b.strand IN ('.', '*'))
)"""

OVERLAPPING_FEATURES_SQL = f"""
WITH {_OVERLAP_BASE}
SELECT DISTINCT a_line_no AS line_no FROM pairs
"""

NON_OVERLAPPING_FEATURES_SQL = f"""
WITH {_OVERLAP_BASE}
SELECT line_no FROM a WHERE line_no NOT IN (SELECT a_line_no FROM pairs)
"""

REMOVE_SHADOWED_FEATURES_SQL = f"""
WITH {_OVERLAP_BASE},
o AS (SELECT * FROM a WHERE line_no IN (SELECT a_line_no FROM pairs)),
hop AS (
    SELECT DISTINCT a.line_no FROM a JOIN o ON a.chrom = o.chrom AND a.start <= o."end" AND o.start <= a."end"
     AND (a.strand = o.strand OR a.strand IS NULL OR o.strand IS NULL
          OR a.strand IN ('.', '*') OR o.strand IN ('.', '*'))
)
SELECT line_no FROM a WHERE line_no NOT IN (SELECT line_no FROM hop)
"""

FEATURE_OVERLAP_PAIRS_SQL = f"""
WITH {_OVERLAP_BASE}
SELECT a_line_no, b_line_no, shared FROM pairs
"""


# --- miRNA catalogues ------------------------------------------------------

def make_unique_names(spark: SparkSession, folder: str) -> DataFrame:
    """miRBase precursor names made unique in file order with '-' suffixes."""
    rows = _gff3(spark, folder, "mirbase").filter(F.col("type") == "miRNA_primary_transcript")
    rows = rows.select("line_no", attr_first("Name").alias("name"))
    return make_unique(rows, "name", "-", "line_no", out="unique_name").select(
        "line_no", "name", "unique_name"
    )


def unnest_mirgenedb_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """One row per Alias item of each MirGeneDB line, with the line's ID."""
    rows = cat.mirgenedb_aliases(_gff3(spark, folder, "mirgenedb"))
    return rows.select("line_no", "position", F.col("ID").alias("id"), F.col("Alias").alias("alias"))


UNNEST_MIRGENEDB_ALIASES_SQL = f"""
WITH {ann_fields_sql(['mirgenedb'])},
al AS (
    SELECT line_no, {gff3_attr_sql('attr', 'ID')} AS id,
           flatten(list_transform(list_filter(string_split(attr, ';'), lambda p: split_part(p, '=', 1) = 'Alias' AND strpos(p, '=') > 0),
                                  lambda p: string_split(substr(p, strpos(p, '=') + 1), ','))) AS aliases
    FROM rowsf
)
SELECT line_no, (pos)::INT AS position, id, aliases[pos] AS alias
FROM al, LATERAL (SELECT unnest(range(1, len(aliases) + 1)) AS pos)
"""


def pad_mature_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """MirGeneDB mature miRNA intervals widened by three bases on both ends."""
    rows = _gff3(spark, folder, "mirgenedb").filter(F.col("type") == "miRNA")
    return cat.pad_intervals(rows).select(
        "line_no", attr_first("ID").alias("id"), "chrom", "strand", "start", "end"
    )


PAD_MATURE_INTERVALS_SQL = f"""
WITH {ann_fields_sql(['mirgenedb'])}
SELECT line_no, {gff3_attr_sql('attr', 'ID')} AS id, chrom, strand, start - 3 AS start, "end" + 3 AS "end"
FROM rowsf WHERE type = 'miRNA'
"""


def trna_gene_span(spark: SparkSession, folder: str) -> DataFrame:
    """Span and row count of each DASHR tRNA gene (body plus fragments) per chromosome and strand."""
    return cat.trna_spans(_gff3(spark, folder, "dashr"))


TRNA_GENE_SPAN_SQL = f"""
WITH {ann_fields_sql(['dashr'])}
SELECT regexp_replace({gff3_attr_sql('attr', 'ID')}, '-tRF[35]$', '') AS gene_id, chrom, strand,
       min(start) AS start, max("end") AS "end", count(*) AS rows
FROM rowsf WHERE type IN ('tRF5', 'tRNA', 'tRF3') AND strpos(chrom, '_') = 0
GROUP BY 1, 2, 3
"""


def mirbase_catalogue_convert(spark: SparkSession, folder: str) -> DataFrame:
    """miRBase precursors and mature miRNAs as gene, transcript and exon rows."""
    return cat.mirbase_genes(_gff3(spark, folder, "mirbase"))


def mirgenedb_catalogue_convert(spark: SparkSession, folder: str) -> DataFrame:
    """MirGeneDB precursors and arms as gene, transcript and exon rows keyed by alias."""
    return cat.mirgenedb_genes(_gff3(spark, folder, "mirgenedb"))


def mature_mirna_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Each MirGeneDB mature miRNA as a padded gene of its own."""
    return cat.mature_level(cat.mirgenedb_genes(_gff3(spark, folder, "mirgenedb")))


def mirbase_mature_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Each miRBase mature miRNA as a padded gene, transcript and exon of its own."""
    return cat.mirbase_mature(_gff3(spark, folder, "mirbase")).select(
        "line_no", "chrom", "source", "type", "start", "end", "strand", "gene_id", "gene_name", "gene_biotype",
        "transcript_id", "transcript_name", "transcript_biotype", "exon_id",
    )


def dashr_catalogue_convert(spark: SparkSession, folder: str) -> DataFrame:
    """DASHR piRNAs and tRNAs (with fragments) as gene, transcript and exon rows."""
    return cat.dashr_genes(_gff3(spark, folder, "dashr"))


def gene_loci(spark: SparkSession, folder: str) -> DataFrame:
    """The genes that reads are counted for: one row per gene locus with name and biotype.

    They are built once in a session, and again only when the catalogues change.
    """

    def build() -> DataFrame:
        mirbase, dashr, refseq = (_gff3(spark, folder, name) for name in ("mirbase", "dashr", "refseq"))
        return cat.gene_loci(mirbase, dashr, _gtf(spark, folder), refseq).select(
            "gene_id", "gene_name", "gene_biotype", "chrom", "start", "end", "strand"
        )

    return kept("gene-loci", inputs.annotation_lines(spark, folder), build)


def merged_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """The merged catalogue before sorting, with its tie-break columns.

    It is written once in a session, and again only when the catalogues change: every
    job that reads it starts from one small table instead of the plans of all conversions.
    """

    def build() -> DataFrame:
        raw = _gff3(spark, folder, *GFF3_CATALOGS)
        mirbase = cat.mirbase_genes(raw.filter(F.col("catalog") == "mirbase"))
        dashr = cat.dashr_genes(raw.filter(F.col("catalog") == "dashr"))
        gencode = cat.gencode_clean(_gtf(spark, folder))
        refseq = cat.refseq_rrna(raw.filter(F.col("catalog") == "refseq"))
        return cat.combine_annotations(mirbase, dashr, gencode, refseq)

    return kept("catalogue", inputs.annotation_lines(spark, folder), build)


def annotation_catalogue_build(spark: SparkSession, folder: str) -> DataFrame:
    """The merged, naturally sorted catalogue of all four converted sources."""
    merged = merged_catalogue(spark, folder)
    keys = [k.alias(f"_k{i}") for i, k in enumerate(genomic_order())]
    tie = ["source_rank", "part", "line_no", "copy"]
    ranked = with_row_id(merged.select("*", *keys), [f"_k{i}" for i in range(5)] + tie, name="rank")
    return ranked.select("rank", *cat.FEATURE_COLS)


# Single catalogues that can be written on their own.
CONVERTED = {
    "gencode": gencode_catalogue_convert,
    "refseq_rrna": refseq_rrna_catalogue_convert,
    "mirbase": mirbase_catalogue_convert,
    "mirbase_mature": mirbase_mature_catalogue,
    "mirgenedb": mirgenedb_catalogue_convert,
    "mirgenedb_mature": mature_mirna_catalogue,
    "dashr": dashr_catalogue_convert,
}


def write_catalogue(spark: SparkSession, folder: str, name: str, out: str) -> None:
    """Write one converted catalogue (a key of ``CONVERTED``) as gzipped GTF, in genomic order."""
    from picoseq.sinks.gtf import write_gtf

    write_gtf(cat.sort_genomic(cat.conform(CONVERTED[name](spark, folder))), out)


def write_annotation(spark: SparkSession, folder: str, out: str) -> dict:
    """Write the merged catalogue as gzipped GTF and the biotype table as CSV under ``out``."""
    from picoseq.sinks.gtf import write_gtf

    merged = merged_catalogue(spark, folder)
    write_gtf(cat.sort_genomic(merged), f"{out.rstrip('/')}/catalogue_gtf")
    cat.biotype_rounds(merged).coalesce(1).write.mode("overwrite").csv(
        f"{out.rstrip('/')}/biotypes", header=True
    )
    return {"gtf": f"{out}/catalogue_gtf", "biotypes": f"{out}/biotypes"}
