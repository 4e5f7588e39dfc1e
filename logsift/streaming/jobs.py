"""Streaming versions of the daily, monthly-bot, alert and word-count reports.

The inputs are landing folders of Parquet line files: access lines
(``file, line_no, line``) and book lines (``book, line_no, line``).  Files
may arrive in any order and late lines update the day they name: no
watermark closes a group, so the state holds one row per day, month or word.
For a large vocabulary, run the word count with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) so state lives on disk.

Each ``start_*`` function starts the query and returns it; with
``available_now=True`` it processes every file present and stops, which is
how a scheduled job catches up.  ``run`` waits for such a query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logsift.functions.tokenize import tokens
from logsift.operators.logs import parse_access_log
from logsift.plans.agents import clean_agents, monthly_bot_stats
from logsift.plans.forensics import SIGNATURE
from logsift.streaming.tables import batch_upsert, latest_rows

ACCESS_SCHEMA = "file string, line_no bigint, line string"
BOOK_SCHEMA = "book string, line_no bigint, line string"

BOT_STATS_VALUES = ("hits", "bot_hits", "nonbot_hits", "bytes", "bot_bytes", "nonbot_bytes")


def line_stream(spark: SparkSession, landing_dir: str, schema: str, max_files: int | None = None) -> DataFrame:
    """Parquet line files of a landing folder as a stream, with a declared schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)


def _start(df: DataFrame, name: str, checkpoint_dir: str, result_dir: str, available_now: bool) -> StreamingQuery:
    # An empty batch -1 gives readers the table's schema before any batch
    # has run; "ignore" leaves it alone on restarts.
    seed = df.sparkSession.createDataFrame([], df.schema)
    seed.write.mode("ignore").parquet(f"{result_dir}/batch_id=-1")
    writer = (
        df.writeStream.queryName(name)
        .outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(batch_upsert(result_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run(query: StreamingQuery) -> None:
    """Wait for a query started with ``available_now=True`` and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_daily_hits(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, result_dir: str,
    max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep ``log_date, hits`` current; invalid lines are skipped."""
    lines = line_stream(spark, landing_dir, ACCESS_SCHEMA, max_files)
    daily = parse_access_log(lines, on_error="drop").groupBy("log_date").agg(F.count(F.lit(1)).alias("hits"))
    return _start(daily, "daily_hits", checkpoint_dir, result_dir, available_now)


def daily_hits_table(spark: SparkSession, result_dir: str) -> DataFrame:
    return latest_rows(spark, result_dir, ["log_date"], ["hits"])


def start_bot_stats(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, result_dir: str,
    max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep the monthly bot statistics current, NULL month for bad lines included."""
    lines = line_stream(spark, landing_dir, ACCESS_SCHEMA, max_files)
    cleaned = clean_agents(parse_access_log(lines, on_error="null"))
    return _start(monthly_bot_stats(cleaned), "bot_stats", checkpoint_dir, result_dir, available_now)


def bot_stats_table(spark: SparkSession, result_dir: str) -> DataFrame:
    return latest_rows(spark, result_dir, ["month"], list(BOT_STATS_VALUES))


def start_word_counts(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, result_dir: str,
    mode: str = "punct", max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep whole-corpus ``word, n`` current as book files arrive."""
    lines = line_stream(spark, landing_dir, BOOK_SCHEMA, max_files)
    counts = lines.select(F.explode(tokens(F.col("line"), mode)).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )
    return _start(counts, "word_counts", checkpoint_dir, result_dir, available_now)


def word_counts_table(spark: SparkSession, result_dir: str) -> DataFrame:
    return latest_rows(spark, result_dir, ["word"], ["n"])


ALERT_COLUMNS = ("file", "line_no", "ip", "ts", "request", "line")
ALERT_SCHEMA = "file string, line_no bigint, ip string, ts timestamp, request string, line string"


def start_attack_alerts(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, alerts_dir: str,
    signature: str = SIGNATURE, max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Append one alert per arriving line holding the signature, exactly once.

    The Parquet file sink commits each batch in its metadata log, so a
    replayed batch never adds a second copy and readers see only committed
    files.
    """
    lines = line_stream(spark, landing_dir, ACCESS_SCHEMA, max_files)
    hits = parse_access_log(lines.filter(F.col("line").contains(signature)), on_error="null")
    alerts = hits.select(*ALERT_COLUMNS)
    writer = (
        alerts.writeStream.queryName("attack_alerts")
        .outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", alerts_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def alerts_table(spark: SparkSession, alerts_dir: str) -> DataFrame:
    return spark.read.schema(ALERT_SCHEMA).parquet(alerts_dir).select(*ALERT_COLUMNS)
