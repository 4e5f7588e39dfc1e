"""Every report equals its DuckDB statement over the same tables."""

from __future__ import annotations

from collections import Counter

import pytest

from compare import diff, duck, spark_rows, sql_rows
from logsift.plans.catalog import REPORTS as REPORTS_BY_NAME
from logsift.plans.reference_sql import ORACLE_SQL

REPORTS = {name: REPORTS_BY_NAME[name] for name in ORACLE_SQL if name in REPORTS_BY_NAME}

# Reports whose rows come out in a defined order.
ORDERED = {
    "top_pages", "top_urls_in_year", "first_main_page_hits", "top_referrer_hosts", "top_countries",
    "first_main_page_hits_geolocated", "unlocated_top_addresses", "network_countries",
    "unclassified_bot_agents", "unclassified_nonbot_agents", "top_agents", "word_top10_whitespace",
    "word_top10_regex", "word_top10_alpha", "word_top20_cased", "word_top20_folded",
    "word_top20_h_prefix", "word_top40_alnum", "merge_partial_counts", "bot_report",
    "referrer_page_edges", "human_top_pages",
}


def _check(spark, data_dir, name):
    con = duck(data_dir)
    ocols, orows = sql_rows(con, ORACLE_SQL[name])
    scols, srows = spark_rows(REPORTS[name](spark, data_dir))
    assert scols == ocols
    if name in ORDERED:
        assert srows == orows
    else:
        assert Counter(srows) == Counter(orows), diff(srows, orows)


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_matches_reference_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    """The small copy with NULLs, repeated rows and repeated keys."""
    _check(spark, f"{data_root}/odd", name)
