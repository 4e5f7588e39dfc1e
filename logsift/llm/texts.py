"""Column expressions and small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.session import fresh_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Everything between words: ASCII characters that are neither digits nor lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is.

    ``lower`` is much faster than ``translate`` and gives the same text
    unless there is an upper-case letter outside A-Z.
    """
    other_capitals = text.rlike(r"[\p{javaUpperCase}\p{javaTitleCase}&&[^A-Z]]")
    return F.when(other_capitals, F.translate(text, UPPER, UPPER.lower())).otherwise(F.lower(text))


def words(text: Column) -> Column:
    """The words of a text in order: runs of digits, letters (A-Z lower-cased) and non-ASCII characters."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def document_key(id_col: str, text_col: str) -> Column:
    """Identifies a document by its id and text, so that a reused or missing id does no harm.

    Rows that repeat both are one document and share every result.
    """
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("hash"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def bound_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Send at most ``rows`` rows to a Python worker at once from now on.

    Spark's default of 10,000 suits short rows; that many whole texts can
    outgrow an executor.  A smaller setting of the session stays; 0 or less
    means no limit there.
    """
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= rows:
        spark.conf.set(BATCH_ROWS, rows)


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared root and read it back.

    Later steps then start from files that survive a lost executor, and
    Spark plans their joins from the table's real size.  ``options`` go to
    the Parquet writer.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Hold a setting in here; the session has its own back afterwards."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def shuffles_removed(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark remove the shuffle files of each query in here as soon as it is done.

    Otherwise they stay until Spark's driver collects garbage.
    """
    return setting(spark, SHUFFLE_CLEANUP, True)


def short_batches(spark: SparkSession, size: int = 4_000_000) -> AbstractContextManager[None]:
    """Send about ``size`` bytes to a Python worker at once in here.

    Spark holds each batch outside its heap, where long ones of binary rows
    leave memory that is not given back.
    """
    return setting(spark, BATCH_BYTES, size)
