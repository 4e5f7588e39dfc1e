"""Which servers' log files, or lines of them, never arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.plans import inputs

#: The folder of a daily log file names its server, its own name the day.
DAILY_FILE = r"/([^/]+)/access\.log-([0-9]{8})\z"


def arrived_files(lines: DataFrame) -> DataFrame:
    """``server, file_date, file, lines, missing_lines`` of every daily log file.

    A line delivered again counts once.  Missing are the numbers from 1 to the
    greatest one that no row has.  Only the short key columns are read, and each
    task drops its own repeats before the shuffle.
    """
    places = lines.filter(F.col("line_no") >= 1).select("file", "line_no").distinct()
    files = places.groupBy("file").agg(F.count(F.lit(1)).alias("lines"), F.max("line_no").alias("last"))
    day = F.try_to_date(F.regexp_extract("file", DAILY_FILE, 2), "yyyyMMdd")
    named = files.select(
        F.regexp_extract("file", DAILY_FILE, 1).alias("server"), day.alias("file_date"), "file", "lines", (F.col("last") - F.col("lines")).alias("missing_lines")
    )
    return named.filter((F.col("server") != "") & F.col("file_date").isNotNull())


def log_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and lines that arrived, and lines that are missing, per server and day.

    Every server has a row for each day from its first file to the last file of
    any server: a day without a file has 0 files and an unknown (NULL) number of
    missing lines.
    """
    files = inputs.written(arrived_files(inputs.access_lines(spark, data_dir)), "arrived_files")
    last_day = files.agg(F.max("file_date")).scalar()
    due = files.groupBy("server").agg(F.min("file_date").alias("first_day"))
    due = due.select("server", F.explode(F.sequence("first_day", last_day)).alias("file_date"))
    arrived = files.groupBy("server", "file_date").agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"), F.sum("missing_lines").alias("missing_lines")
    )
    return due.join(arrived, ["server", "file_date"], "left").select(
        "server", "file_date", F.coalesce("files", F.lit(0)).alias("files"), F.coalesce("lines", F.lit(0)).alias("lines"), "missing_lines"
    )
