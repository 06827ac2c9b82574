"""Writers for the outputs a sequencing core hands on: GTF, CSV, FASTQ, matrices."""
