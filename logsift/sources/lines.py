"""Reading raw lines.

Two shapes of input are supported:

* **line tables** - Parquet (or any columnar table) with one row per line,
  typically ``file, line_no, line`` as written by a log shipper.  Filters on
  ``file`` are pushed into the scan, so selecting one month's folder reads
  only the matching row groups.
* **text trees** - plain text files under a folder, read with Spark's text
  source.  ``file`` comes from the ``_metadata.file_path`` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, names: Sequence[str], schema: str) -> DataFrame:
    """Several tables stored as ``<data_dir>/<name>.parquet`` in one scan.

    ``schema`` lists the columns to read, so no file is opened to find them;
    a column missing from a table is NULL in its rows.
    """
    paths = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in names]
    return spark.read.schema(schema).parquet(*paths)


def read_line_table(spark: SparkSession, paths: str | Sequence[str], recursive: bool = False) -> DataFrame:
    """A Parquet line table (``file, line_no, line`` or similar).

    ``recursive`` reads every Parquet file below the given folders, however
    deeply nested (a year/month/server tree of line files).
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.option("recursiveFileLookup", "true") if recursive else spark.read
    return reader.parquet(*paths)


def read_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    recursive: bool = False,
    glob: str | None = None,
    line_sep: str | None = None,
) -> DataFrame:
    """Text files as ``file, line``; globs and gzip work as in ``spark.read.text``.

    ``recursive`` descends into every sub-folder (a year/month/server tree);
    ``glob`` keeps only file names matching it.  Lines end at a line feed, a
    carriage return or both, or only at ``line_sep`` where it is given.  A
    byte-order mark that starts a file is not part of its first line.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.format("text")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    df = reader.load(paths)
    return df.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def tag_by_file(df: DataFrame, rules: Sequence[tuple[str, str]], default: str = "other", file_col: str = "file") -> DataFrame:
    """Add ``tag``: the first rule whose substring the file name contains (case-sensitive)."""
    expr: Column | None = None
    for text, tag in rules:
        cond = F.col(file_col).contains(text)
        expr = F.when(cond, F.lit(tag)) if expr is None else expr.when(cond, F.lit(tag))
    tag_col = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn("tag", tag_col)


def read_tagged(
    spark: SparkSession,
    paths: str | Sequence[str],
    rules: Sequence[tuple[str, str]],
    default: str = "other",
    recursive: bool = True,
) -> DataFrame:
    """One scan of a mixed folder: ``file, line, tag`` with the tag taken from the file name."""
    return tag_by_file(read_lines(spark, paths, recursive=recursive), rules, default)


def under_folder(df: DataFrame, folder: str, file_col: str = "file") -> DataFrame:
    """Rows whose file lies below ``folder`` (a prefix of the path)."""
    prefix = folder if folder.endswith("/") else folder + "/"
    return df.filter(F.col(file_col).startswith(prefix))
