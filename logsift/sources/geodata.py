"""Readers for geolocation inputs: address lookup TSV and block/location CSVs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logsift.operators.geo import clean_ip_lookup
from logsift.sources.lines import read_lines

BLOCK_SCHEMA = (
    "network string, geoname_id bigint, registered_country_geoname_id bigint, "
    "represented_country_geoname_id bigint, is_anonymous_proxy int, is_satellite_provider int"
)
LOCATION_SCHEMA = (
    "geoname_id bigint, locale_code string, continent_code string, continent_name string, "
    "country_iso_code string, country_name string"
)


def read_ip_lookup(spark: SparkSession, paths: str | Sequence[str], recursive: bool = False) -> DataFrame:
    """Address-to-country TSV files to one country per address (see ``clean_ip_lookup``)."""
    return clean_ip_lookup(read_lines(spark, paths, recursive=recursive))


def read_blocks(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Network-block CSV files with a header, read with a declared schema.

    The CSV reader honours quotes, so a quoted field holding a comma stays one
    field.
    """
    return spark.read.csv(paths, header=True, schema=BLOCK_SCHEMA, mode="PERMISSIVE")


def read_locations(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Location CSV files with a header (``"Isles, Outer"`` is one field)."""
    return spark.read.csv(paths, header=True, schema=LOCATION_SCHEMA, mode="PERMISSIVE")
