"""User-agent reports: operating systems, bots and unclassified agents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.accesslog import is_bot, utc_hour, utc_month
from logsift.operators.agents import unclassified_agents, with_bot, with_os
from logsift.operators.relational import count_by, sample_rows, sort_by_key, split_totals, top_k
from logsift.plans import inputs
from logsift.sources.staging import stage


def os_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per recognised operating system (windows, mac, linux), bots included."""
    logs = with_os(inputs.logs(spark, data_dir).select("agent"))
    recognised = logs.filter(F.col("os").isNotNull() & (F.col("os") != ""))
    return count_by(recognised, "os", name="hits")


def unclassified_bot_agents(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """``k`` sample agents of bots with no recognised OS, by agent text; not distinct."""
    rows = unclassified_agents(inputs.logs(spark, data_dir).select("agent"), bot=True)
    return sample_rows(rows.select("agent"), k, "agent")


def unclassified_nonbot_agents(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """``k`` sample agents of non-bots with no recognised OS, by agent text; not distinct."""
    rows = unclassified_agents(inputs.logs(spark, data_dir).select("agent"), bot=False)
    return sample_rows(rows.select("agent"), k, "agent")


def clean_agents(logs: DataFrame) -> DataFrame:
    """Cleaned rows for the bot statistics: instant, size, agent and bot flag.

    Invalid rows keep a NULL instant; a NULL agent counts as non-bot.
    """
    return logs.select(
        "ts", "size", "agent", F.coalesce(is_bot(F.col("agent")), F.lit(False)).alias("bot")
    )


def cleaned_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows of every access line (see :func:`clean_agents`)."""
    return clean_agents(inputs.logs(spark, data_dir).select("ts", "size", "agent"))


def monthly_bot_stats(cleaned: DataFrame) -> DataFrame:
    """Per UTC month (NULL for invalid rows): hits, bot and non-bot hits, bytes, bot and non-bot bytes."""
    by_month = cleaned.withColumn("month", utc_month(F.col("ts")))
    return split_totals(by_month, ["month"], "bot", "size").select(
        "month", "hits", "bot_hits", "nonbot_hits", "bytes", "bot_bytes", "nonbot_bytes"
    )


def bot_stats_monthly(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly bot and non-bot totals, bad lines in a NULL month.

    Stages the cleaned rows (time, size, agent, bot flag) as the temporary
    view ``cleaned_agents``, then
    overwrites the monthly statistics table (Parquet) and returns it.
    """
    stats = monthly_bot_stats(stage(cleaned_agents(spark, data_dir), "cleaned_agents"))
    out = inputs.out_folder(spark, out_dir, "bot_stats_monthly")
    stats.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def bot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly bot and non-bot hits for valid months, ascending."""
    stats = monthly_bot_stats(cleaned_agents(spark, data_dir))
    valid_months = stats.filter(F.col("month").isNotNull()).select("month", "bot_hits", "nonbot_hits")
    return sort_by_key(valid_months, "month", bounded=True)


def os_bot_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and distinct agent texts per (OS, bot flag), unclassified agents included."""
    hits = with_bot(with_os(inputs.hits(spark, data_dir).select("agent")))
    return hits.groupBy("os", "bot").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("agent").alias("distinct_agents")
    )


def top_agents(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent agent texts with their bot flag; ties by agent."""
    counted = count_by(inputs.hits(spark, data_dir), "agent", name="hits")
    top = top_k(counted, k, F.col("hits").desc(), F.col("agent").asc())
    return top.select("agent", "hits", is_bot(F.col("agent")).alias("bot"))



def crawler_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: hits and bytes of bot agents and of everyone else.

    Shows when crawlers load the site, to plan rate limits.  Bytes ignore
    unknown sizes.
    """
    hits = inputs.hits(spark, data_dir).select(
        utc_hour(F.col("ts")).alias("hour"), "size", F.coalesce(is_bot(F.col("agent")), F.lit(False)).alias("bot")
    )
    return split_totals(hits, ["hour"], "bot", "size").select(
        "hour", "hits", "bot_hits", "nonbot_hits", "bot_bytes", "nonbot_bytes"
    )
