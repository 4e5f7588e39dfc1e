"""Keep the typed log table current while log files arrive in portions.

A line is identified by its file and line number; rows equal in both are copies
of one line.  A delivery is merged by that key: its lines are parsed once, those
that the table has are left out, and the rest is appended.  Copies have the same
text and so the same month, which is why only the months that a delivery touches
are read, and only months with new lines get new files.

Under the table's folder lie

* ``hits/month=yyyy-MM/`` - valid lines, once each, with the delivery they came in;
* ``quarantine/`` - invalid lines, once each;
* ``deliveries/`` - one row of counts per delivery.

A delivery that was cut short can simply be added again: lines that did arrive
are known by then.  Deliveries are added one at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logsift.operators.logs import parse_access_log
from logsift.plans import inputs
from logsift.plans.ingest import TABLE_COLUMNS
from logsift.session import fresh_dir

HIT_COLUMNS = ("file", "line_no", "ip", "ts", "log_date", "method", "url", "status", "size", "referrer", "agent", "wikipage", "month")
_FIELDS = (
    "file string, line_no bigint, ip string, identity string, user string, time_raw string, request string, method string, url string, "
    "protocol string, status int, size bigint, referrer string, agent string, ts timestamp, log_date date, log_time string, wikipage string"
)
HITS_SCHEMA = f"{_FIELDS}, delivery string, month string"
QUARANTINE_SCHEMA = "file string, line_no bigint, line string, delivery string"
DELIVERY_SCHEMA = "delivery string, rows_read bigint, added bigint, known bigint, invalid bigint"


def _identity() -> Column:
    """File and line number as one value, so that a missing one equals itself."""
    return F.struct("file", "line_no")


def _missing_from(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Rows whose identity ``known`` does not have."""
    return rows.join(known.select(_identity().alias("_known")), _identity() == F.col("_known"), "left_anti")


def read_hits(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed table: one row per valid line, with the ``delivery`` that brought it."""
    return spark.read.schema(HITS_SCHEMA).parquet(f"{table_dir}/hits")


def read_quarantined(spark: SparkSession, table_dir: str) -> DataFrame:
    """Invalid lines, once each."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{table_dir}/quarantine")


def read_deliveries(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counts of every delivery: rows read, lines added, rows already known (or repeated within it), lines newly quarantined."""
    return spark.read.schema(DELIVERY_SCHEMA).json(f"{table_dir}/deliveries")


def create_table(spark: SparkSession, table_dir: str) -> None:
    """Make an empty table; one that exists stays as it is."""
    spark.createDataFrame([], HITS_SCHEMA).write.mode("append").partitionBy("month").parquet(f"{table_dir}/hits")
    spark.createDataFrame([], QUARANTINE_SCHEMA).write.mode("append").parquet(f"{table_dir}/quarantine")


def add_delivery(spark: SparkSession, lines: DataFrame, table_dir: str, delivery: str) -> dict[str, int]:
    """Merge ``lines`` (file, line_no, line) into the table and return the delivery's counts.

    ``delivery`` names this delivery and no other; after a failed attempt it is
    given again.  ``rows_read = added + known + invalid`` always.
    """
    create_table(spark, table_dir)
    counts = Observation("delivery")
    parsed = parse_access_log(lines.select("file", "line_no", "line")).observe(counts, F.count(F.lit(1)).alias("rows_read"))
    month = F.when(F.col("is_valid"), F.date_format("log_date", "yyyy-MM")).alias("month")
    text = F.when(~F.col("is_valid"), F.col("line")).alias("line")
    work = fresh_dir(spark, "delivery")
    once = parsed.select(*TABLE_COLUMNS[:-1], "is_valid", text, month, F.lit(delivery).alias("delivery")).dropDuplicates(["file", "line_no"])
    once.write.parquet(work)
    arrived = spark.read.schema(once.schema).parquet(work)

    touched = [r.month for r in arrived.filter("is_valid").select("month").distinct().collect()]  # bounded by the calendar
    there = read_hits(spark, table_dir).filter(F.col("month").isin(touched))
    new = _missing_from(arrived.filter("is_valid"), there).drop("is_valid", "line")
    # Small months are written by one task each, and a month with most of the lines by several.
    new.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(f"{table_dir}/hits")
    quarantined = read_quarantined(spark, table_dir)
    bad = _missing_from(arrived.filter("not is_valid"), quarantined).select("file", "line_no", "line", "delivery")
    bad.write.mode("append").parquet(f"{table_dir}/quarantine")

    # Counted from what was written, so that a second attempt counts the lines of the first.
    own = F.col("delivery") == delivery
    audit = {"rows_read": int(counts.get["rows_read"])}
    audit["added"] = read_hits(spark, table_dir).filter(F.col("month").isin(touched) & own).count()
    audit["invalid"] = read_quarantined(spark, table_dir).filter(own).count()
    audit["known"] = audit["rows_read"] - audit["added"] - audit["invalid"]
    spark.createDataFrame([{"delivery": delivery, **audit}], DELIVERY_SCHEMA).coalesce(1).write.mode("append").json(f"{table_dir}/deliveries")
    return audit


def load_deliveries(spark: SparkSession, deliveries: dict[str, DataFrame], table_dir: str | None = None) -> DataFrame:
    """Add several deliveries in order and return the table they leave, without the columns that only auditing needs."""
    out = inputs.out_folder(spark, table_dir, "log_table")
    create_table(spark, out)
    for name, lines in deliveries.items():
        add_delivery(spark, lines, out, name)
    return read_hits(spark, out).select(*HIT_COLUMNS)
