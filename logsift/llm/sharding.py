"""Stable assignment of records to weighted shards by rendezvous hashing.

Every record scores each shard from a hash of its key and the shard's number
and goes to the highest score.  A new shard can only win records for itself,
so growing from n to n+1 equal shards moves about one record in n+1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.llm.texts import free_name, stored
from logsift.sources.lines import read_table


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that wins ``key``; shard i receives a share in proportion to ``weights[i]``.

    With u uniform in (0, 1) per key and shard, the largest ``-weight / ln(u)``
    wins.  Records without a key cannot be told apart and share one shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    text = key.cast("string")

    def score(weight: Column, shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(shard, text), 11) + 0.5) / 2.0**53
        return F.struct((-weight / F.ln(uniform)).alias("score"), shard.alias("shard"))

    return F.array_max(F.transform(F.lit([float(w) for w in weights]), score))["shard"]


def number_within(df: DataFrame, group: str, order: Sequence[str], slot: str, rows_per_cell: int = 100_000) -> DataFrame:
    """Add ``slot``: a gapless number from 0 within each value of ``group``.

    A group may hold any share of the rows, so it is numbered in cells of
    about ``rows_per_cell`` rows; each cell starts where the cells before it
    end.  ``df`` is read more than once and should be a stored table.
    """
    cells = max(1, df.count() // rows_per_cell)
    cell, before = free_name(df, "cell"), free_name(df, "before")
    df = df.withColumn(cell, F.pmod(F.xxhash64(*order), F.lit(cells)))
    ahead = Window.partitionBy(group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(group, cell).count().select(
        group, cell, F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias(before)
    )
    within = F.row_number().over(Window.partitionBy(group, cell).orderBy(*order)) - 1
    numbered = df.withColumn(slot, within.cast("long")).join(starts, [group, cell])
    return numbered.withColumn(slot, F.col(slot) + F.col(before)).drop(cell, before)


def write_shards(df: DataFrame, key: str, weights: Sequence[float], path: str) -> None:
    """Write ``df`` with one folder per shard below ``path``, which must not exist yet."""
    df.withColumn("shard", shard_of(F.col(key), weights)).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """The shard, size and place of every document, and its shard if one more were added.

    Columns: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8),
    ``text_crc32``, ``law`` (``key``: id and shard count alone decide),
    ``shard``, ``slot`` (gapless from 0 within the shard), ``grown_shard``.
    A NULL text has no bytes.
    """
    docs, text = read_table(spark, data_dir, "documents"), F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), [1.0] * shards).alias("shard"),
        shard_of(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    numbered = number_within(stored(placed, "shards"), "shard", ["doc_id", "text_crc32", "size"], "slot")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
