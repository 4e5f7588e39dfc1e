"""logsift: access-log and text analytics written as Spark DataFrame plans.

The package turns raw text lines (web-server access logs, address lookups,
network blocks, article dumps, prose books and partial word counts) into
typed DataFrames and reports.  Every transformation is a built-in Spark
expression, so Catalyst can prune columns, push filters into the scan and
plan joins and aggregations that scale with the cluster.

Layout:

* ``logsift.functions`` - Column expressions (log grammar, tokenizers, IPv4).
* ``logsift.sources``   - readers and writers for line files and reports.
* ``logsift.operators`` - DataFrame -> DataFrame building blocks.
* ``logsift.plans``     - end-to-end reports over a folder of input tables,
  listed by name in ``logsift.plans.catalog`` and runnable with
  ``python -m logsift REPORT DATA_DIR``.
* ``logsift.streaming`` - incremental versions of the reports over arriving files.
"""

__version__ = "0.1.0"
