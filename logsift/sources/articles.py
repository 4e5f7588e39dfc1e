"""Reader for article dump files (unquoted tab-separated text)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logsift.operators.articles import with_month
from logsift.sources.lines import read_lines


def read_articles(spark: SparkSession, paths: str | Sequence[str], recursive: bool = False) -> DataFrame:
    """Dump files as ``file, line, month`` (month NULL when the row gives none)."""
    return with_month(read_lines(spark, paths, recursive=recursive))
