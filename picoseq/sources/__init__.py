"""Scans of the raw inputs: tables, annotation text, FASTQ text, FASTA text, listings."""
