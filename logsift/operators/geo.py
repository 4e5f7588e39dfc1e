"""Geolocation: exact address lookup and longest-prefix network blocks.

Scale notes
-----------
* Hits are counted per address *before* any join.  One crawler can send a
  tenth of all hits; the partial aggregation folds its rows inside each task,
  so the join sees one row per (address, key) instead of every hit.
* Joins carry no broadcast hint unless the side has a proven size bound.
  Spark's planner broadcasts a side only when its measured or estimated size
  is under ``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution
  re-checks it from the real shuffle sizes) and falls back to a sort-merge
  join otherwise, with skewed partitions split by
  ``spark.sql.adaptive.skewJoin``.
* A range join (``address BETWEEN start AND end``) would plan as a nested
  loop.  Instead each block is listed under every /24 bucket it covers, the
  addresses are equi-joined on their bucket, and the range test runs inside
  that join.  A /24 bucket holds at most 256 addresses and the blocks that
  cover it, so no bucket can grow with the data.
* IPv6 blocks are found by equality alone: each address is listed once per
  prefix length that any block has (at most 129), cut to that many bits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.ipv4 import cidr_end, cidr_prefix, cidr_start, ipv4_to_long
from logsift.functions.ipv6 import cidr6_prefix, ipv6_number, network_bits

# Width of the buckets used by the block range join, as a shift of the address.
BUCKET_SHIFT = 8

_WS = " \t\n\u000b\f\r"


def clean_ip_lookup(lookup_lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Address-to-country lines to one country per address.

    Keeps lines with exactly two tab-separated fields, trims white space
    (including CR) from both, drops empty addresses or countries, and settles
    an address listed more than once by taking the greatest country (byte
    order).  A header line becomes an ordinary row with address ``ip``.
    """
    parts = F.split(F.col(line_col), "\t", -1)
    rows = lookup_lines.select(
        F.btrim(F.get(parts, 0), F.lit(_WS)).alias("ip"),
        F.btrim(F.get(parts, 1), F.lit(_WS)).alias("country"),
        F.size(parts).alias("_fields"),
    )
    return (
        rows.filter((F.col("_fields") == 2) & (F.col("ip") != "") & (F.col("country") != ""))
        .groupBy("ip")
        .agg(F.max("country").alias("country"))
    )


def _by_address(lookup: DataFrame) -> DataFrame:
    """The lookup keyed by its address in a struct.

    The cleaned lookup ends in a grouping by ``ip``.  A join on ``ip`` would
    reuse that partitioning, and Spark splits a crawler's many hits over
    several tasks only where both sides are shuffled for the join itself.
    """
    return lookup.withColumn("_address", F.struct("ip")).drop("ip")


def geolocate(hits: DataFrame, lookup: DataFrame) -> DataFrame:
    """Inner, many-to-one join of hits to the cleaned lookup on the exact address.

    ``lookup`` has one row per ip, so the join never adds rows; unmatched
    hits are left out.
    """
    return hits.join(_by_address(lookup), F.struct("ip") == F.col("_address"), "inner").drop("_address")


def unlocated(hits: DataFrame, lookup: DataFrame) -> DataFrame:
    """Hits whose address has no country in the lookup."""
    return hits.join(_by_address(lookup.select("ip")), F.struct("ip") == F.col("_address"), "left_anti")


def hits_per_address(hits: DataFrame, *keys: str) -> DataFrame:
    """Hits counted per address (and extra keys): the pre-aggregation before a join."""
    return hits.groupBy("ip", *keys).agg(F.count(F.lit(1)).alias("hits"))


def country_hits(hits: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Matched hits per country (and extra keys) through the exact lookup."""
    per_ip = hits_per_address(hits, *keys)
    return per_ip.join(lookup, "ip").groupBy("country", *keys).agg(F.sum("hits").alias("hits"))


def block_countries(blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Every block with its numeric range, prefix and country name.

    ``country`` is NULL when the block has no location id or the id is not
    among the locations.  Overlapping blocks all appear.
    """
    names = locations.select("geoname_id", F.col("country_name").alias("country"))
    net = F.col("network")
    ranged = blocks.select(
        net,
        "geoname_id",
        cidr_start(net).alias("start_ip"),
        cidr_end(net).alias("end_ip"),
        cidr_prefix(net).alias("prefix"),
    )
    return ranged.join(names, "geoname_id", "left").select("network", "start_ip", "end_ip", "prefix", "country")


def locate_addresses(addresses: DataFrame, blocks: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Longest-prefix block for each distinct address.

    ``addresses`` has one row per ``ip`` text; ``blocks`` comes from
    :func:`block_countries`.  Returns ``ip``, the ``carry`` columns, ``network``
    and ``country`` for addresses inside some block (country NULL when the
    most specific block has none); non-IPv4 addresses and addresses in no
    block are absent.  Carrying per-address columns (such as hit counts)
    through the lookup saves joining the result back to them.
    """
    addr = addresses.select("ip", *carry, ipv4_to_long(F.col("ip")).alias("addr")).filter(F.col("addr").isNotNull())
    addr = addr.withColumn("bucket", F.shiftright("addr", BUCKET_SHIFT))
    spread = blocks.filter(F.col("start_ip").isNotNull()).select(
        "network", "country", "prefix", "start_ip", "end_ip",
        F.explode(
            F.sequence(F.shiftright("start_ip", BUCKET_SHIFT), F.shiftright("end_ip", BUCKET_SHIFT))
        ).alias("bucket"),
    )
    joined = addr.join(
        spread,
        (addr["bucket"] == spread["bucket"])
        & (addr["addr"] >= spread["start_ip"])
        & (addr["addr"] <= spread["end_ip"]),
    )
    best = joined.groupBy("ip").agg(
        *[F.max(c).alias(c) for c in carry],
        F.max_by(F.struct("network", "country"), F.col("prefix")).alias("b"),
    )
    return best.select("ip", *carry, "b.network", "b.country")


def country_hits_by_network(hits: DataFrame, blocks: DataFrame, *keys: str) -> DataFrame:
    """Matched hits per country through the most specific block of each address.

    Hits are counted per address first; each counted address then finds its
    block, carrying its count, and counts are summed per country.
    """
    if keys:
        per_ip = hits_per_address(hits, *keys)
        located = locate_addresses(per_ip.select("ip").distinct(), blocks).filter(F.col("country").isNotNull())
        return per_ip.join(located, "ip").groupBy("country", *keys).agg(F.sum("hits").alias("hits"))
    located = locate_addresses(hits_per_address(hits), blocks, carry=("hits",))
    return located.filter(F.col("country").isNotNull()).groupBy("country").agg(F.sum("hits").alias("hits"))


def block_countries_v6(blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Every IPv6 block with its prefix length, leading bits and country name (NULL when unknown)."""
    names = locations.select("geoname_id", F.col("country_name").alias("country"))
    parsed = blocks.select(
        "network", "geoname_id", cidr6_prefix(F.col("network")).alias("prefix"), ipv6_number(F.substring_index("network", "/", 1)).alias("number")
    ).filter(F.col("prefix").isNotNull() & F.col("number").isNotNull())
    cut = parsed.withColumn("bits", network_bits(F.col("number"), F.col("prefix")))
    return cut.join(names, "geoname_id", "left").select("network", "prefix", "bits", "country")


def locate_addresses_v6(addresses: DataFrame, blocks: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Longest-prefix block for each distinct IPv6 address, as :func:`locate_addresses` does for IPv4.

    ``blocks`` comes from :func:`block_countries_v6`.  Addresses keep the text
    they have in ``addresses``; different texts of one address get one block.
    """
    lengths = blocks.agg(F.collect_set("prefix")).scalar()
    numbered = addresses.select("ip", *carry, ipv6_number(F.col("ip")).alias("number")).filter(F.col("number").isNotNull())
    spread = numbered.withColumn("prefix", F.explode(lengths)).withColumn("bits", network_bits(F.col("number"), F.col("prefix")))
    best = spread.join(blocks, ["prefix", "bits"]).groupBy("ip").agg(
        *[F.max(c).alias(c) for c in carry], F.max_by(F.struct("network", "country"), F.col("prefix")).alias("b")
    )
    return best.select("ip", *carry, "b.network", "b.country")


def country_hits_by_network_v6(hits: DataFrame, blocks: DataFrame) -> DataFrame:
    """IPv6 hits per country through the most specific block; hits are counted per address first."""
    located = locate_addresses_v6(hits_per_address(hits), blocks, carry=("hits",))
    return located.filter(F.col("country").isNotNull()).groupBy("country").agg(F.sum("hits").alias("hits"))


def address_countries(addresses: DataFrame, lookup: DataFrame, blocks: DataFrame, blocks_v6: DataFrame) -> DataFrame:
    """``ip, country, located_by`` of every distinct address that can be placed.

    The exact lookup comes first (``lookup``); addresses that it lacks get the
    country of their most specific IPv4 or IPv6 block (``block``).
    """
    known = addresses.select("ip").join(lookup, "ip", "left")
    left = known.filter(F.col("country").isNull()).select("ip")
    by_block = locate_addresses(left, blocks).unionByName(locate_addresses_v6(left, blocks_v6)).filter(F.col("country").isNotNull())
    by_lookup = known.filter(F.col("country").isNotNull())
    return by_lookup.select("ip", "country", F.lit("lookup").alias("located_by")).unionByName(by_block.select("ip", "country", F.lit("block").alias("located_by")))


def with_country(hits: DataFrame, places: DataFrame) -> DataFrame:
    """Every hit with ``country`` and ``located_by`` from :func:`address_countries`; unplaced hits get NULL and ``none``."""
    joined = hits.join(_by_address(places), F.struct("ip") == F.col("_address"), "left").drop("_address")
    return joined.withColumn("located_by", F.coalesce("located_by", F.lit("none")))
