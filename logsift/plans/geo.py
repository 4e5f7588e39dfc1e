"""Geolocation reports: countries of hits by exact address or by network block.

A hit is matched when its address text equals an address of the cleaned
lookup (one country per address), so the join never adds rows.  Counting
reports aggregate hits per address before the join; see
:mod:`logsift.operators.geo` for the join strategy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.accesslog import is_bot
from logsift.operators import geo
from logsift.operators.agents import with_os
from logsift.operators.logs import for_page
from logsift.operators.relational import first_k, top_k
from logsift.plans import inputs
from logsift.plans.traffic import MAIN_PAGE
from logsift.sources.lines import read_tables, tag_by_file
from logsift.sources.reports import read_keyed_json, read_tsv, write_keyed_json, write_tsv


def ip_lookup_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One country per address from the raw lookup lines."""
    return inputs.lookup(spark, data_dir)


def hits_geolocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matched hit with its address, country and URL."""
    hits = inputs.hits(spark, data_dir).select("ip", "url")
    return geo.geolocate(hits, inputs.lookup(spark, data_dir)).select("ip", "country", "url")


def country_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country and URL of every matched hit."""
    return hits_geolocated(spark, data_dir).select("country", "url")


def country_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched hits per country."""
    return geo.country_hits(inputs.hits(spark, data_dir), inputs.lookup(spark, data_dir)).select("country", "hits")


def top_countries(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` countries sending most hits (ties by country descending).

    From raw log and lookup lines to a ranked report, written as keyed JSON
    lines.  Hits are counted per address inside each task before the join,
    so a country or address holding most hits never sits whole on one worker.
    """
    order = [F.col("hits").desc(), F.col("country").desc()]
    top = top_k(country_hits(spark, data_dir), k, *order).select("hits", "country")
    out = inputs.out_folder(spark, out_dir, "top_countries")
    write_keyed_json(top, "country", "hits", out, order=order, single_file=True)
    return read_keyed_json(spark, out, "country", "string", "hits", "bigint").select("hits", "country")


def first_main_page_hits_geolocated(spark: SparkSession, data_dir: str, k: int = 50, page: str = MAIN_PAGE) -> DataFrame:
    """First ``k`` matched hits on ``page`` by written date, country and raw line."""
    hits = for_page(inputs.hits(spark, data_dir), page).select("ip", "log_date", "line")
    located = geo.geolocate(hits, inputs.lookup(spark, data_dir))
    return first_k(located.select("log_date", "country", "line"), k, "log_date", "country", "line")


def main_page_hits_by_country(spark: SparkSession, data_dir: str, out_dir: str | None = None, page: str = MAIN_PAGE) -> DataFrame:
    """Matched hits on ``page`` per country, written as one file ordered by country."""
    hits = for_page(inputs.hits(spark, data_dir), page)
    counted = geo.country_hits(hits, inputs.lookup(spark, data_dir)).select("country", "hits")
    out = inputs.out_folder(spark, out_dir, "main_page_hits_by_country")
    write_tsv(counted, out, ["country", "hits"], order=[F.col("country")], single_file=True)
    return read_tsv(spark, out, "country string, hits bigint")


def block_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every network block with its numeric range, prefix and country."""
    return inputs.blocks(spark, data_dir)


def network_countries(spark: SparkSession, data_dir: str, k: int = 40) -> DataFrame:
    """The first ``k`` blocks having a country, by start address then prefix length."""
    named = inputs.blocks(spark, data_dir).filter(F.col("country").isNotNull())
    return first_k(named, k, "start_ip", "prefix").select("network", "country")


def country_hits_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched hits per country through the longest-prefix block of each address."""
    return geo.country_hits_by_network(inputs.hits(spark, data_dir), inputs.blocks(spark, data_dir)).select("country", "hits")


def country_hits_by_network_v6(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched hits of IPv6 addresses, in any text form, per country of their longest-prefix block."""
    return geo.country_hits_by_network_v6(inputs.hits(spark, data_dir), inputs.blocks_v6(spark, data_dir)).select("country", "hits")


ENRICHED_COLUMNS = ("file", "line_no", "ip", "ts", "log_date", "url", "wikipage", "status", "size", "os", "bot", "country", "located_by")


def enriched_hits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every hit with its country, operating system and bot flag, written as one Parquet table.

    Each address is placed once, by the exact lookup or else by its network
    block, and the hits are joined to the result.  Addresses are taken from
    the raw lines (all before the first space), so no line is parsed twice.
    """
    lines = inputs.access_lines(spark, data_dir)
    addresses = lines.select(F.substring_index("line", " ", 1).alias("ip")).distinct()
    places = geo.address_countries(addresses, inputs.lookup(spark, data_dir), inputs.blocks(spark, data_dir), inputs.blocks_v6(spark, data_dir))
    hits = with_os(inputs.hits(spark, data_dir)).withColumn("bot", F.coalesce(is_bot(F.col("agent")), F.lit(False)))
    out = inputs.out_folder(spark, out_dir, "enriched_hits")
    geo.with_country(hits, inputs.written(places, "address_countries")).select(*ENRICHED_COLUMNS).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def unlocated_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits whose address the lookup cannot place."""
    hits = inputs.hits(spark, data_dir).select("ip", "log_date", "url", "line")
    return geo.unlocated(hits, inputs.lookup(spark, data_dir))


def unlocated_top_addresses(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` unplaced addresses with most hits; ties by address text."""
    per_ip = geo.hits_per_address(inputs.hits(spark, data_dir))
    missing = geo.unlocated(per_ip, inputs.lookup(spark, data_dir))
    return top_k(missing, k, F.col("hits").desc(), F.col("ip").asc()).select("ip", "hits")


def daily_hits_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched hits per written day and country."""
    counted = geo.country_hits(inputs.hits(spark, data_dir), inputs.lookup(spark, data_dir), "log_date")
    return counted.select("log_date", "country", "hits")


def lookup_block_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses placed by both the lookup and the blocks, in different countries."""
    per_ip = geo.hits_per_address(inputs.hits(spark, data_dir))
    by_lookup = per_ip.join(inputs.lookup(spark, data_dir).withColumnRenamed("country", "lookup_country"), "ip")
    both = geo.locate_addresses(by_lookup, inputs.blocks(spark, data_dir), carry=("lookup_country", "hits"))
    return both.filter(F.col("country").isNotNull() & (F.col("lookup_country") != F.col("country"))).select(
        "ip", "lookup_country", F.col("country").alias("block_country"), "hits"
    )


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row audit of a geolocation load.

    Log rows are counted per address in one pass (invalid lines form the
    NULL address group), matched against the lookup, and summed.  The
    lookup's line count is a scalar subquery, so the result is a single
    aggregate without any cross join.
    """
    logs = inputs.logs(spark, data_dir)
    per_ip = logs.groupBy("ip").agg(F.count(F.lit(1)).alias("n"))
    matched = per_ip.join(inputs.lookup(spark, data_dir).withColumn("_m", F.lit(True)).select("ip", "_m"), "ip", "left")
    lookup_rows = inputs.ip_lookup_lines(spark, data_dir).agg(F.count(F.lit(1))).scalar()
    totals = matched.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("log_rows"),
        F.coalesce(F.sum(F.when(F.col("ip").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("invalid_lines"),
        F.coalesce(F.sum(F.when(F.col("ip").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("hits"),
        F.coalesce(F.sum(F.when(F.col("_m"), F.col("n"))), F.lit(0)).cast("bigint").alias("matched_hits"),
    )
    return totals.select(
        lookup_rows.alias("lookup_rows"),
        "log_rows",
        "invalid_lines",
        "hits",
        "matched_hits",
        (F.col("hits") - F.col("matched_hits")).alias("unmatched_hits"),
    )


TAG_RULES = (("addr-country", "lookup"), ("access.log", "log"))


def tagged_input_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per (tag, file) over the mixed log and lookup inputs, tagged by file name.

    Both inputs are read by one file scan; only the ``file`` column is read.
    """
    mixed = read_tables(spark, data_dir, ["access_lines", "ip_lookup_lines"], "file string")
    return tag_by_file(mixed, TAG_RULES).groupBy("tag", "file").agg(F.count(F.lit(1)).alias("lines"))
