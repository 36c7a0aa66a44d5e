"""berkas: turn OCR output of scanned registry filings into validated tables with Spark.

The package is a set of plain ``DataFrame -> DataFrame`` operators (``berkas.operators``),
column-expression helpers (``berkas.functions``), readers and writers (``berkas.sources``),
whole jobs that read a folder of tables (``berkas.plans``) and incremental jobs built on
Structured Streaming (``berkas.streaming``).
"""

__version__ = "0.1.0"
