"""Report exports: a single ordered TSV file and keyed JSON lines, with read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.plans import inputs
from logsift.plans.traffic import daily_hit_counts, page_hits, top_pages_of
from logsift.sources.reports import read_keyed_json, read_text_lines, write_keyed_json, write_tsv


def daily_hits_tsv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write daily hits as one ``yyyy-MM-dd<TAB>hits`` file, ascending, and return its lines."""
    daily = daily_hit_counts(inputs.hits(spark, data_dir))
    out = inputs.out_folder(spark, out_dir, "daily_hits_tsv_export")
    write_tsv(daily, out, ["log_date", "hits"], order=[F.col("log_date")], single_file=True)
    return read_text_lines(spark, out)


def top_pages_keyed_json(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """Write the top pages as ``<json title>\\t<json hits>`` lines and return them."""
    top = top_pages_of(page_hits(spark, data_dir), k)
    out = inputs.out_folder(spark, out_dir, "top_pages_keyed_json")
    order = [F.col("hits").desc(), F.col("wikipage").desc_nulls_last()]
    write_keyed_json(top, "wikipage", "hits", out, order=order, single_file=True)
    return read_text_lines(spark, out)


def keyed_json_readback(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """Write the top pages as keyed JSON lines and read them back as ``wikipage, hits``."""
    out = inputs.out_folder(spark, out_dir, "keyed_json_readback")
    top_pages_keyed_json(spark, data_dir, out, k)
    return read_keyed_json(spark, out, "wikipage", "string", "hits", "bigint")
