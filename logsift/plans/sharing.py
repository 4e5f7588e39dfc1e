"""Tables made to be handed on: a dashboard's summary, and a log without its visitors."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.accesslog import is_bot, os_family
from logsift.plans import inputs


def _visitor_fields() -> tuple[Column, Column]:
    agent = F.col("agent")
    return F.coalesce(os_family(agent), F.lit("")).alias("os"), F.coalesce(is_bot(agent), F.lit(False)).alias("bot")


def traffic_cube(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hits, bytes and distinct addresses for any mix of month, country, system and bot flag.

    NULL in one of the four columns means all its values; unknown countries and
    systems are ''.  Hits are folded per address first, so the sixteen groupings
    repeat short rows, and an address is located once, however many hits it has.
    The table is written to ``out_dir`` (Parquet) and returned.
    """
    hits = inputs.hits(spark, data_dir).select("ip", F.substring(F.col("log_date").cast("string"), 1, 7).alias("month"), *_visitor_fields(), "size")
    folded = hits.groupBy("ip", "month", "os", "bot").agg(
        F.count(F.lit(1)).alias("hits"), F.try_sum(F.coalesce("size", F.lit(0))).alias("bytes")
    )
    located = folded.join(inputs.lookup(spark, data_dir), "ip", "left").withColumn("country", F.coalesce("country", F.lit("")))
    cube = located.cube("month", "country", "os", "bot").agg(
        F.sum("hits").alias("hits"), F.try_sum("bytes").alias("bytes"), F.count_distinct("ip").alias("addresses")
    )
    out = inputs.out_folder(spark, out_dir, "traffic_cube")
    cube.write.mode("overwrite").parquet(out)
    return spark.read.schema(cube.schema).parquet(out)


def pseudonym(value: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of a text as hex: equal for equal texts, and not to be guessed without ``secret``."""
    key = secret.ljust(64, b"\0")
    if len(key) > 64:
        raise ValueError("a secret has at most 64 bytes")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256)
    return F.sha2(F.concat(outer, F.unhex(digest)), 256)


def common_values(hits: DataFrame, column: str, visitors: int) -> DataFrame:
    """``same``: the values of ``column`` that at least ``visitors`` visitors share, each in a struct to join by."""
    pairs = hits.filter(F.col(column).isNotNull()).select(column, "visitor").distinct()
    shared = pairs.groupBy(column).agg(F.count(F.lit(1)).alias("visitors")).filter(F.col("visitors") >= visitors)
    return shared.select(F.struct(column).alias("same"))


def shareable_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, secret: bytes | None = None, min_visitors: int = 5
) -> DataFrame:
    """The log for outside researchers: one row per hit, without anything personal.

    ``visitor`` stands for the address.  It depends on ``secret``, by default a
    new random one that is kept nowhere, so that two releases can't be linked;
    pass one to continue an earlier release.  The secret is part of the query
    plan: don't hand on Spark's event logs.  Pages and countries that fewer than
    ``min_visitors`` visitors share are NULL.

    Only pseudonyms are stored on the way; the address lookup gets them too.
    The released table is written to ``out_dir`` (Parquet) and returned.
    """
    visitor = pseudonym(F.col("ip"), secret or secrets.token_bytes(32)).alias("visitor")
    hits = inputs.hits(spark, data_dir).select(visitor, "log_date", F.col("wikipage").alias("page"), "status", "size", *_visitor_fields())
    hits = inputs.written(hits, "pseudonymous_hits")
    known = inputs.lookup(spark, data_dir).select(visitor, "country").join(hits.select("visitor").distinct(), "visitor", "left_semi")
    known = inputs.written(known, "visitor_countries")
    countries = known.join(common_values(known, "country", min_visitors), F.struct("country") == F.col("same"), "left_semi")
    pages = inputs.written(common_values(hits, "page", min_visitors), "common_pages")
    # Keyed by structs, hits are shuffled for these joins alone, so Spark can split a hot page or visitor.
    released = (
        hits.join(pages, F.struct("page") == F.col("same"), "left")
        .withColumn("page", F.col("same.page")).drop("same")
        .join(countries.select(F.struct("visitor").alias("same"), "country"), F.struct("visitor") == F.col("same"), "left")
        .select("visitor", "log_date", "page", "country", "status", "size", "os", "bot")
    )
    out = inputs.out_folder(spark, out_dir, "shareable_log")
    released.write.mode("overwrite").parquet(out)
    return spark.read.schema(released.schema).parquet(out)
