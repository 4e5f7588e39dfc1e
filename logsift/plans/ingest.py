"""Load the whole access-log tree into a typed, month-partitioned table.

One scan, one parse and one write produce both outputs under ``out_dir``:

* ``data/kind=valid/month=yyyy-MM/`` - the typed table of valid rows,
  partitioned by the month of the written date; read it with ``read_ingested``;
* ``data/kind=quarantine/`` - the invalid rows (``file, line_no, line``); read
  them with ``read_quarantine``;
* ``audit/`` - one JSON row with the numbers of rows read, valid and
  quarantined, taken from ``observe`` metrics of the write.

Writing both kinds in one partitioned write means the grammar runs once and
nothing has to be cached between two writes, which would mean holding the
whole parsed log at scale.  Valid rows store no raw line and invalid rows no
parsed fields, so neither side pays for the other's columns.  Every run
replaces all outputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logsift.operators.logs import COMBINED, COMMON, LOG_FIELDS, Layout, parse_layouts
from logsift.plans import inputs
from logsift.sources.lines import read_line_table

TABLE_COLUMNS = ("file", "line_no", *LOG_FIELDS, "month")
QUARANTINE_COLUMNS = ("file", "line_no", "line")

# Schema of everything under data/, partition columns last.
DATA_SCHEMA = (
    "file string, line_no bigint, ip string, identity string, user string, time_raw string, "
    "request string, method string, url string, protocol string, status int, size bigint, "
    "referrer string, agent string, ts timestamp, log_date date, log_time string, wikipage string, "
    "line string, layout string, kind string, month string"
)


def ingest_lines(spark: SparkSession, lines: DataFrame, out_dir: str, layouts: Sequence[Layout] = (COMBINED,)) -> dict[str, int]:
    """Parse ``lines`` (file, line_no, line); write table, quarantine and audit.

    A line in none of the ``layouts`` is invalid.
    Returns the audit counts; ``rows_read = valid + quarantined`` always.
    """
    parsed = parse_layouts(lines, layouts)
    valid = F.col("is_valid")
    rows = parsed.select(
        "file",
        "line_no",
        *LOG_FIELDS,
        F.when(~valid, F.col("line")).alias("line"),
        "layout",
        F.when(valid, F.lit("valid")).otherwise(F.lit("quarantine")).alias("kind"),
        F.when(valid, F.date_format("log_date", "yyyy-MM")).alias("month"),
    )
    counts = Observation("ingest")
    observed = rows.observe(
        counts,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("kind") == "valid").alias("valid"),
        F.count_if(F.col("kind") == "quarantine").alias("quarantined"),
    )
    observed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("kind", "month").parquet(f"{out_dir}/data")
    audit = {k: int(v) for k, v in counts.get.items()}
    spark.createDataFrame([audit]).select("rows_read", "valid", "quarantined").coalesce(1).write.mode(
        "overwrite"
    ).json(f"{out_dir}/audit")
    return audit


def _written(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    # The data folder always exists after a write, even when one kind has no
    # rows; the kind partition filter prunes the other kind's folders.
    return spark.read.schema(DATA_SCHEMA).parquet(f"{out_dir}/data").filter(F.col("kind") == kind)


def read_ingested(spark: SparkSession, out_dir: str, columns: Sequence[str] = TABLE_COLUMNS) -> DataFrame:
    """The typed table written by :func:`ingest_lines` (empty when no line was valid).

    ``columns`` may also name ``layout``, the layout of each line.
    """
    return _written(spark, out_dir, "valid").select(*columns)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined lines written by :func:`ingest_lines` (empty when none)."""
    return _written(spark, out_dir, "quarantine").select(*QUARANTINE_COLUMNS)


def read_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    """The audit row written by :func:`ingest_lines`."""
    return spark.read.schema("rows_read bigint, valid bigint, quarantined bigint").json(f"{out_dir}/audit")


def ingest_access_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest every file of the log tree and return the written typed table.

    Every Parquet line file below ``<data_dir>/access_lines.parquet`` is read,
    however deeply nested, including folders outside the expected years.
    """
    out = inputs.out_folder(spark, out_dir, "ingest_access_logs")
    tree = read_line_table(spark, f"{data_dir.rstrip('/')}/access_lines.parquet", recursive=True)
    ingest_lines(spark, tree, out)
    return read_ingested(spark, out)


LAYOUT_COLUMNS = (
    "file", "line_no", "layout", "ip", "user", "ts", "log_date", "method", "url", "status", "size", "referrer", "agent", "wikipage"
)


def multi_layout_log_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load lines in the combined or the common layout into one typed table; other lines are quarantined.

    Lines without referrer and agent, which the combined layout alone would
    reject, are kept with these two fields NULL.
    """
    out = inputs.out_folder(spark, out_dir, "multi_layout_log_load")
    ingest_lines(spark, inputs.access_lines(spark, data_dir), out, (COMBINED, COMMON))
    return read_ingested(spark, out, LAYOUT_COLUMNS)
