"""Attack forensics: who sent a SQL-injection signature, when, and what else.

The cheap literal test on the raw line runs before parsing, so only the few
matching lines pay for the grammar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators import geo
from logsift.operators.logs import match_signature, parse_access_log
from logsift.operators.relational import distinct_values, total
from logsift.plans import inputs

# The SQL-injection signature the attackers sent, and the broader marker.
SIGNATURE = "CHAR(45,113,55,45,90,45)"
MARKER = "CHAR"


def matching_lines(spark: SparkSession, data_dir: str, text: str) -> DataFrame:
    """Raw access lines containing ``text`` (case-sensitive), valid or not."""
    return match_signature(inputs.access_lines(spark, data_dir), text)


def attack_count(spark: SparkSession, data_dir: str, signature: str = SIGNATURE) -> DataFrame:
    """Number of raw lines holding the signature."""
    return total(matching_lines(spark, data_dir, signature), name="hits")


def attack_sources(spark: SparkSession, data_dir: str, signature: str = SIGNATURE) -> DataFrame:
    """Distinct addresses that sent the signature (NULL for an invalid such line)."""
    return distinct_values(parse_access_log(matching_lines(spark, data_dir, signature)), "ip")


def attack_dates(spark: SparkSession, data_dir: str, signature: str = SIGNATURE) -> DataFrame:
    """Distinct written dates on which the signature was sent."""
    return distinct_values(parse_access_log(matching_lines(spark, data_dir, signature)), "log_date")


def attack_requests(spark: SparkSession, data_dir: str, marker: str = MARKER) -> DataFrame:
    """Distinct requests among lines holding the broader marker."""
    return distinct_values(parse_access_log(matching_lines(spark, data_dir, marker)), "request")


def _sources(spark: SparkSession, data_dir: str, signature: str) -> DataFrame:
    """The signature's senders, written first: they are few, which the joins below can then rely on."""
    return inputs.written(attack_sources(spark, data_dir, signature).filter(F.col("ip").isNotNull()), "attack_sources")


def attacker_other_requests(spark: SparkSession, data_dir: str, signature: str = SIGNATURE, marker: str = MARKER) -> DataFrame:
    """Distinct marker requests of the signature's senders that lack the signature."""
    lines = matching_lines(spark, data_dir, marker).filter(~F.col("line").contains(signature))
    rows = parse_access_log(lines, on_error="drop")
    from_sources = rows.join(_sources(spark, data_dir, signature), "ip", "left_semi")
    return distinct_values(from_sources, "ip", "request")


def attack_timeline(spark: SparkSession, data_dir: str, signature: str = SIGNATURE, marker: str = MARKER) -> DataFrame:
    """Per source address and written day: signature lines, other marker lines, the rest.

    Only the senders' hits are counted: Spark sees that their table is small
    and moves the semi-join below the aggregation.
    """
    hits = inputs.hits(spark, data_dir)
    sig = F.col("line").contains(signature)
    mark = F.col("line").contains(marker)
    per_day = hits.groupBy("ip", "log_date").agg(
        F.count_if(sig).alias("signature_hits"),
        F.count_if(mark & ~sig).alias("char_hits"),
        F.count_if(~mark).alias("other_hits"),
    )
    return per_day.join(_sources(spark, data_dir, signature), "ip", "left_semi")


def attacker_countries_by_network(spark: SparkSession, data_dir: str, signature: str = SIGNATURE) -> DataFrame:
    """Each signature sender with its longest-prefix block and that block's country."""
    sources = _sources(spark, data_dir, signature)
    located = geo.locate_addresses(sources, inputs.blocks(spark, data_dir))
    return sources.join(located, "ip", "left").select("ip", "network", "country")
