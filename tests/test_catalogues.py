"""Catalogue conversion rules on invented catalogue lines."""

from pyspark.sql import functions as F

from picoseq.operators import catalogues as cat
from picoseq.sinks.gtf import gtf_text
from picoseq.sources.annotation import attr_first, attr_last, parse_gff3, parse_gtf


def lines(spark, catalog, texts):
    return spark.createDataFrame(
        [(catalog, i + 1, t) for i, t in enumerate(texts)], "catalog string, line_no long, text string"
    )


T = "\t"


def test_gff3_attributes_lists_and_comments(spark):
    df = parse_gff3(lines(spark, "x", [
        "##gff-version 3",
        T.join(["chr1", ".", "miRNA", "5", "9", ".", "+", ".", "ID=a;Alias=M1,M2;Note=x=y;"]) + "\r",
        "",
    ]))
    row = df.first()
    assert df.count() == 1 and row.score is None and row.phase is None
    assert [(a.key, a.value) for a in row.attrs] == [("ID", "a"), ("Alias", "M1"), ("Alias", "M2"), ("Note", "x=y")]


def test_gtf_quoted_semicolon_unquoted_and_repeats(spark):
    attrs = 'gene_id "G1"; gene_name "A;B"; level 2; tag "basic"; tag "PAR"'
    df = parse_gtf(lines(spark, "gencode", [T.join(["chr1", "S", "gene", "1", "9", ".", "-", ".", attrs])]))
    row = df.select("attrs", attr_first("gene_name").alias("n"), attr_last("tag").alias("t")).first()
    assert row.n == "A;B" and row.t == "PAR"
    assert [(a.key, a.value) for a in row.attrs][2] == ("level", "2")


def test_gencode_tags_and_biotypes(spark):
    rows = [
        'gene_id "G1"; gene_type "lncRNA"; tag "basic"; tag "PAR";',
        'gene_id "G2"; gene_type "lncRNA";',
        'gene_id "G3"; gene_type "miRNA";',
        'gene_id "G4"; tag "readthrough_transcript"; tag "basic"',
        'gene_id "G5"',
    ]
    texts = [T.join(["chr1", "S", "gene", "1", "9", ".", "+", ".", a]) for a in rows]
    out = cat.gencode_clean(parse_gtf(lines(spark, "gencode", texts)))
    assert sorted(r.gene_id for r in out.collect()) == ["G2", "G4", "G5"]


def test_trna_three_rows_make_seven(spark):
    texts = [
        T.join(["chr2", "D", "tRF3", "100", "118", ".", "-", ".", "ID=tRNA-X-1-tRF3;ncbiAccession=T1"]),
        T.join(["chr2", "D", "tRNA", "100", "172", ".", "-", ".", "ID=tRNA-X-1;ncbiAccession=T1"]),
        T.join(["chr2", "D", "tRF5", "140", "175", ".", "-", ".", "ID=tRNA-X-1-tRF5;ncbiAccession=T1"]),
        T.join(["chr2_alt", "D", "tRNA", "1", "70", ".", "+", ".", "ID=tRNA-Y-1;ncbiAccession=T2"]),
    ]
    out = cat.dashr_trna(parse_gff3(lines(spark, "dashr", texts))).collect()
    assert len(out) == 7
    gene = [r for r in out if r.type == "gene"][0]
    assert (gene.gene_id, gene.start, gene.end, gene.transcript_id) == ("tRNA-X-1", 100, 175, None)
    exons = sorted(r.exon_id for r in out if r.type == "exon")
    assert exons == ["tRNA-X-1-tRF3.e", "tRNA-X-1-tRF5.e", "tRNA-X-1.e"]


def test_pirna_ids_made_unique(spark):
    texts = [
        T.join(["chr1", "D", "piRNA", "10", "35", "0", "+", ".", "ID=piR-1;ncbiAccession=DQ1"]),
        T.join(["chr3", "D", "piRNA", "50", "75", "0", ".", ".", "ID=piR-1;ncbiAccession=DQ1"]),
    ]
    out = cat.dashr_pirna(parse_gff3(lines(spark, "dashr", texts)))
    genes = sorted((r.gene_id, r.gene_name) for r in out.filter("type = 'gene'").collect())
    assert genes == [("DQ1", "pir-1"), ("DQ1_1", "pir-1_1")]
    assert out.filter("type = 'transcript'").select("transcript_biotype").distinct().first()[0] == "tRNA"


def test_mirbase_names_and_fill_down(spark):
    texts = [
        T.join(["chr1", ".", "miRNA_primary_transcript", "100", "170", ".", "+", ".", "ID=MI1;Name=hsa-let-7"]),
        T.join(["chr1", ".", "miRNA", "105", "126", ".", "+", ".", "ID=MIMAT1;Name=hsa-let-7-5p;Derives_from=MI1"]),
        T.join(["chr1", ".", "miRNA_primary_transcript", "300", "370", ".", "+", ".", "ID=MI1;Name=hsa-let-7"]),
    ]
    out = cat.mirbase_genes(parse_gff3(lines(spark, "mirbase", texts))).orderBy("line_no", "copy").collect()
    assert [r.type for r in out] == ["gene", "transcript", "exon", "gene"]
    assert [r.gene_id for r in out] == ["MI1", "MI1", "MI1", "MI1_1"]
    assert [r.gene_name for r in out] == ["hsa-let-7", "hsa-let-7", "hsa-let-7", "hsa-let-7-1"]
    assert out[2].exon_id == "MIMAT1.e" and out[1].transcript_name == "hsa-let-7-5p"


def test_mirgenedb_missing_alias_and_mature_level(spark):
    texts = [
        T.join(["chr1", "M", "pre_miRNA", "100", "170", ".", "+", ".", "ID=Mir-1_pre;Alias=MI9"]),
        T.join(["chr1", "M", "miRNA", "105", "126", ".", "+", ".", "ID=Mir-1_5p;Alias=MIMAT9"]),
        T.join(["chr1", "M", "miRNA", "140", "160", ".", "+", ".", "ID=Mir-1_3p*"]),
    ]
    genes = cat.mirgenedb_genes(parse_gff3(lines(spark, "mirgenedb", texts)))
    rows = genes.orderBy("line_no", "copy").collect()
    assert [r.type for r in rows] == ["gene", "transcript", "exon"]
    assert all(r.gene_id == "MI9" and r.gene_name == "Mir-1_pre" for r in rows)
    mature = cat.mature_level(genes).orderBy("copy").collect()
    assert [r.type for r in mature] == ["gene", "transcript", "exon"]
    assert mature[0].gene_id == "MIMAT9" and mature[0].transcript_id is None and mature[0].start == 102
    assert mature[1].transcript_id == "MIMAT9.t" and mature[1].transcript_name == "Mir-1_5pt"


def test_refseq_rrna_chromosomes(spark):
    texts = [
        T.join(["NC_1.1", "RefSeq", "region", "1", "9000", ".", "+", ".", "ID=r1;chromosome=7"]),
        T.join(["NW_2.1", "RefSeq", "region", "1", "900", ".", "+", ".", "ID=r2;chromosome=Unknown"]),
        T.join(["NC_1.1", "BestRefSeq", "gene", "10", "130", ".", "-", ".", "ID=g1;Dbxref=GeneID:55,HGNC:1;gene=RNA5S;gene_biotype=rRNA"]),
        T.join(["NW_2.1", "BestRefSeq", "gene", "10", "130", ".", "-", ".", "ID=g2;Dbxref=GeneID:56;gene=RNA5T;gene_biotype=rRNA"]),
        T.join(["NC_1.1", "Gnomon", "gene", "10", "130", ".", "-", ".", "ID=g3;Dbxref=GeneID:57;gene=X;gene_biotype=rRNA"]),
    ]
    out = cat.refseq_rrna(parse_gff3(lines(spark, "refseq", texts))).orderBy("copy").collect()
    assert [(r.chrom, r.type, r.gene_id) for r in out] == [
        ("chr7", "gene", "55"), ("chr7", "transcript", "55"), ("chr7", "exon", "55")
    ]
    assert out[2].exon_id == "55.t.e" and out[1].transcript_name == "RNA5S"


def test_gtf_text_round_trip(spark):
    df = spark.createDataFrame(
        [("chr1", "src", "exon", 5, 9, None, "+", None, "G", "lncRNA", None, "T", None, None, "E")],
        "chrom string, source string, type string, start long, end long, score double, strand string, "
        "phase int, gene_id string, gene_biotype string, gene_name string, transcript_id string, "
        "transcript_biotype string, transcript_name string, exon_id string",
    )
    text = df.select(gtf_text().alias("text")).first().text
    assert text == 'chr1\tsrc\texon\t5\t9\t.\t+\t.\tgene_id "G"; gene_biotype "lncRNA"; transcript_id "T"; exon_id "E";'
    back = parse_gtf(lines(spark, "gencode", [text])).select(attr_first("exon_id").alias("e")).first()
    assert back.e == "E"


def test_biotype_rounds_null_is_long(spark):
    df = spark.createDataFrame([("miRNA",), (None,), ("mature_miRNA",), ("Y_RNA",)], "gene_biotype string")
    got = {r.biotype: r.assignation_round for r in cat.biotype_rounds(df).collect()}
    assert got == {"miRNA": "small", None: "long", "mature_miRNA": "long", "Y_RNA": "small"}
    assert F is not None
