"""The raw tables a report reads, by name, from a data folder.

``access_lines`` (file, line_no, line), ``ip_lookup_lines`` (file, line),
``net_blocks``, ``net_blocks_v6`` and ``geo_locations`` (geolocation data),
``article_lines`` (file, line), ``prose_lines`` (book, line_no, line) and
``count_shards`` (shard, line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.operators.geo import block_countries, block_countries_v6, clean_ip_lookup
from logsift.operators.logs import parse_access_log
from logsift.session import fresh_dir
from logsift.sources.lines import read_table


def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_lines")


def logs(spark: SparkSession, data_dir: str, on_error: str = "null") -> DataFrame:
    """All access lines parsed; ``on_error="drop"`` keeps only the valid hits."""
    return parse_access_log(access_lines(spark, data_dir), on_error=on_error)


def hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid parsed access lines; replayed rows count each time."""
    return logs(spark, data_dir, on_error="drop")


def ip_lookup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ip_lookup_lines")


def lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One country per address from the lookup lines."""
    return clean_ip_lookup(ip_lookup_lines(spark, data_dir))


def blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network blocks with numeric ranges and country names."""
    return block_countries(read_table(spark, data_dir, "net_blocks"), read_table(spark, data_dir, "geo_locations"))


def blocks_v6(spark: SparkSession, data_dir: str) -> DataFrame:
    """IPv6 network blocks with their leading bits and country names."""
    return block_countries_v6(read_table(spark, data_dir, "net_blocks_v6"), read_table(spark, data_dir, "geo_locations"))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back.

    Spark then knows the size of a small join side before it plans the join.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def out_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """``out_dir`` when given, else a fresh folder for this run in the shared folder."""
    return out_dir if out_dir else fresh_dir(spark, name)
