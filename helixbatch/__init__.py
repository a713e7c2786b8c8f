"""helixbatch: sequencing-run analytics on Spark.

Turns the raw files of a paired-end sequencing batch (run manifest, FASTA
genome, FASTQ reads, SAM alignments, kept tool reports, read-QC archives and
committed JSON records) into DataFrames, and reduces them with ordinary Spark
joins, aggregations and windows to one 21-column metrics record per run.

Every public function takes and returns DataFrames; nothing is collected to
the driver and no external bioinformatics program is needed.
"""

__all__ = [
    "functions",
    "operators",
    "plans",
    "schemas",
    "session",
    "sinks",
    "sources",
    "streaming",
]
