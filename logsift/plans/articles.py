"""The article dump: activity per month, the current pages, and pages that readers miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators.articles import article_month, current_articles, field_count, is_article, title_updates
from logsift.operators.relational import count_by
from logsift.sources.lines import read_table
from logsift.sources.reports import read_tsv, write_tsv
from logsift.plans import inputs


def article_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "article_lines")


def articles_by_month(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Article rows per ``yyyy-MM`` of their last update, written as one ascending report.

    The dump is unquoted tab-separated text; only its first three fields are
    read.  Rows without a month are left out (see :func:`article_month_rejects`).
    """
    months = article_lines(spark, data_dir).select(article_month(F.col("line")).alias("month"))
    counted = count_by(months.filter(F.col("month").isNotNull()), "month", name="n")
    out = inputs.out_folder(spark, out_dir, "articles_by_month")
    write_tsv(counted, out, ["month", "n"], order=[F.col("month")], single_file=True)
    return read_tsv(spark, out, "month string, n bigint")


def article_month_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Article rows that give no month, with their field count, written to a quarantine."""
    rows = article_lines(spark, data_dir)
    bad = rows.filter(article_month(F.col("line")).isNull()).select(
        "file", "line", field_count(F.col("line")).alias("fields")
    )
    out = inputs.out_folder(spark, out_dir, "article_month_rejects")
    bad.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def article_dump_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the article dump into a typed table with one current row per page.

    Writes ``table`` and ``quarantine`` (the invalid lines as ``file, line``,
    repeats included) under ``out_dir``, replacing earlier ones, and returns
    the table.
    """
    lines = article_lines(spark, data_dir)
    out = inputs.out_folder(spark, out_dir, "article_dump_load")
    lines.filter(~is_article(F.col("line"))).select("file", "line").write.mode("overwrite").parquet(f"{out}/quarantine")
    current_articles(lines).write.mode("overwrite").parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table")


def page_upkeep_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested pages with their hits, whether an article has that title, and its last update.

    Shows much-read pages that are outdated and requested pages that nobody
    has written.  Both sides have one row per title before they meet.
    """
    pages = count_by(inputs.hits(spark, data_dir).filter(F.col("wikipage").isNotNull()), "wikipage", name="hits")
    titles = title_updates(article_lines(spark, data_dir))
    joined = pages.join(titles, F.col("wikipage") == F.col("title"), "left")
    return joined.select("wikipage", "hits", F.col("title").isNotNull().alias("has_article"), "last_updated")
