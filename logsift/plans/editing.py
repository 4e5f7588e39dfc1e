"""Reports for the editors of a wiki: links to mend and pages that gain readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions.accesslog import is_bot
from logsift.plans import inputs


def unanswered_links(hits: DataFrame) -> DataFrame:
    """``url, referrer, hits, first_ts, last_ts`` of links that lead to missing pages.

    A URL is missing since its last hit with a status other than 404; only later
    hits count, so a mended URL has none.  The log is parsed once: it is first
    folded to one row per answered URL and one per failed link and instant.
    """
    failed = F.coalesce(F.col("status") == 404, F.lit(False))
    linked = ~F.col("referrer").isin("-", "")
    folded = (
        hits.filter((F.col("url") != "") & (~failed | linked))
        .groupBy("url", F.when(failed, F.col("referrer")).alias("referrer"), F.when(failed, F.col("ts")).alias("failed_ts"))
        .agg(F.count(F.lit(1)).alias("hits"), F.max("ts").alias("last_ts"))
    )
    folded = inputs.written(folded, "link_checks")
    answered = folded.filter("failed_ts IS NULL").select(F.struct("url").alias("same"), F.col("last_ts").alias("answered_ts"))
    # Keyed by a struct, both sides are shuffled for the join alone, so Spark can split a URL that fails very often.
    checked = folded.filter("failed_ts IS NOT NULL").join(answered, F.struct("url") == F.col("same"), "left")
    dead = checked.filter("answered_ts IS NULL OR failed_ts > answered_ts")
    return dead.groupBy("url", "referrer").agg(
        F.sum("hits").alias("hits"), F.min("failed_ts").alias("first_ts"), F.max("failed_ts").alias("last_ts")
    )


def dead_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links to missing pages with the page that holds each, so that editors can mend them."""
    return unanswered_links(inputs.hits(spark, data_dir).select("url", "referrer", "status", "ts"))


def rising_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each month, the ``k`` wiki pages whose human hits grew most over the month before.

    Ties go by title.  The first month has nothing to compare with and is left out.
    """
    hits = inputs.hits(spark, data_dir).filter(F.col("wikipage").isNotNull() & ~F.coalesce(is_bot(F.col("agent")), F.lit(False)))
    monthly = hits.groupBy(F.trunc("log_date", "month").alias("start"), "wikipage").agg(F.count(F.lit(1)).alias("hits"))
    monthly = inputs.written(monthly, "monthly_page_hits")
    # Each count also stands as the previous one of the next month, so one grouping puts both side by side.
    now = monthly.select("start", "wikipage", "hits", F.lit(0).cast("bigint").alias("previous_hits"))
    then = monthly.select(F.add_months("start", 1).alias("start"), "wikipage", F.lit(0).cast("bigint").alias("hits"), F.col("hits").alias("previous_hits"))
    compared = now.union(then).groupBy("start", "wikipage").agg(F.sum("hits").alias("hits"), F.sum("previous_hits").alias("previous_hits"))
    rise = F.col("hits") - F.col("previous_hits")
    risen = compared.withColumn("rise", rise).filter((F.col("rise") > 0) & (F.col("start") > monthly.agg(F.min("start")).scalar()))
    best = Window.partitionBy("start").orderBy(F.col("rise").desc(), F.col("wikipage").asc())
    ranked = risen.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select(F.date_format("start", "yyyy-MM").alias("month"), "rank", "wikipage", "hits", "previous_hits", "rise")
