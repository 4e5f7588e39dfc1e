"""Standing reports from compressed text logs, parsed once.

The logs are loaded into the typed table, and every report reads only the
columns and months it needs from there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators import geo
from logsift.operators.agents import with_os
from logsift.operators.relational import count_by, count_by_period
from logsift.plans import ingest, inputs
from logsift.plans.traffic import top_urls
from logsift.sources.lines import read_lines


def standing_reports(hits: DataFrame, lookup: DataFrame, year: int = 2012, k: int = 20) -> DataFrame:
    """``report, item, hits`` over a typed log table.

    Reports: hits per ``day`` as written, per wiki ``page``, per recognised
    operating system (``os``), per ``country`` of the exact lookup, and of the
    ``k`` most requested URLs in ``year`` (``url``).  Only the last one reads
    less than all months, those of its year.
    """

    def report(name: str, counted: DataFrame, item: Column) -> DataFrame:
        return counted.select(F.lit(name).alias("report"), item.alias("item"), "hits")

    reports = [
        report("day", count_by_period(hits, "log_date", "day", name="hits"), F.col("day").cast("string")),
        report("page", count_by(hits.filter(F.col("wikipage").isNotNull()), "wikipage", name="hits"), F.col("wikipage")),
        report("os", count_by(with_os(hits).filter(F.col("os") != ""), "os", name="hits"), F.col("os")),
        report("country", geo.country_hits(hits, lookup), F.col("country")),
        report("url", top_urls(hits.filter(F.col("month").startswith(f"{year:04d}-")), k), F.col("url")),
    ]
    return reduce(DataFrame.unionByName, reports)


def reports_from_text_logs(spark: SparkSession, log_dir: str, lookup: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Load the text logs below ``log_dir`` (plain or gzip) and answer the standing reports.

    Lines end at line feeds alone.  The typed table, partitioned by month, the
    quarantine and the audit are kept in ``out_dir`` for later reports; see
    :mod:`logsift.plans.ingest` for their readers.  Text files number no lines,
    so ``line_no`` is NULL there.
    """
    lines = read_lines(spark, log_dir, recursive=True, line_sep="\n")
    out = inputs.out_folder(spark, out_dir, "text_logs")
    ingest.ingest_lines(spark, lines.withColumn("line_no", F.lit(None).cast("bigint")), out)
    return standing_reports(ingest.read_ingested(spark, out), lookup)
