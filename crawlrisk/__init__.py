"""Phishing features, models and reports over a stored web crawl, on Apache Spark.

The packages are layered in this order:

* `functions`: Spark SQL expressions over single values such as a URL, a page or a CSV record.
* `operators`: DataFrame transformations.
* `sources`: readers and writers for tables, files and job outputs.
* `ml`: fitted preprocessing, the voting ensemble and its diagnostics.
* `plans` and `streaming`: end-to-end batch and streaming jobs.
* `queries`: one entry point per job or report, run against a directory of tables.
"""

__version__ = "0.1.0"
