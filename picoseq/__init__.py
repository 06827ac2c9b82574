"""picoseq: droplet single-cell small-RNA sequencing analytics on Spark.

The package turns raw sequencing clusters, sample tables, FASTQ text, a
barcode whitelist, a FASTA genome and gene catalogues into demultiplexed
reads, a merged gene annotation, genome placements and cell-by-feature
molecule counts with quality-control tables. Every operator is a
DataFrame -> DataFrame function, so Catalyst plans the whole job.

Layout:
    sources/    scans of the raw text and table inputs
    functions/  column expressions (DNA, attributes, trimming, barcodes)
    operators/  reusable relational building blocks (ordering, interval
                and Hamming joins, catalogue reshaping, demultiplexing,
                alignment, quantification, QC, sketches)
    plans/      whole jobs over a folder of input tables
    sinks/      writers (GTF, CSV sample sheets, FASTQ, sparse matrices)
    streaming/  Structured Streaming variants of demultiplexing
"""

__version__ = "0.1.0"
