"""Every batch report by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logsift.plans import agents, articles, completeness, editing, exports, forensics, geo, ingest, sharing, traffic, words

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    # access-log loading and checks
    "parse_access_log": traffic.parsed_access_log,
    "ingest_access_logs": ingest.ingest_access_logs,
    "multi_layout_log_load": ingest.multi_layout_log_load,
    "access_log_rejects": traffic.access_log_rejects,
    "ingest_audit": geo.ingest_audit,
    "tagged_input_counts": geo.tagged_input_counts,
    "month_folder_daily_hits": traffic.month_folder_daily_hits,
    "late_lines_by_day": traffic.late_lines_by_day,
    "replayed_lines": traffic.replayed_lines,
    "log_completeness": completeness.log_completeness,
    # traffic
    "daily_hits": traffic.daily_hits,
    "daily_hits_no_special": traffic.daily_hits_no_special,
    "daily_hits_sorted": traffic.daily_hits_sorted,
    "page_hits": traffic.page_hits,
    "top_pages": traffic.top_pages,
    "top_urls_in_year": traffic.top_urls_in_year,
    "first_main_page_hits": traffic.first_main_page_hits,
    "hourly_hits_utc": traffic.hourly_hits_utc,
    "status_daily": traffic.status_daily,
    "status_class_daily": traffic.status_class_daily,
    "bytes_by_page": traffic.bytes_by_page,
    "page_first_seen": traffic.page_first_seen,
    "top_referrer_hosts": traffic.top_referrer_hosts,
    "referrer_page_edges": traffic.referrer_page_edges,
    "human_top_pages": traffic.human_top_pages,
    "address_visits": traffic.address_visits,
    "visits_daily": traffic.visits_daily,
    "approx_daily_unique_addresses": traffic.approx_daily_unique_addresses,
    # geolocation
    "ip_lookup_clean": geo.ip_lookup_clean,
    "hits_geolocated": geo.hits_geolocated,
    "country_urls": geo.country_urls,
    "country_hits": geo.country_hits,
    "top_countries": geo.top_countries,
    "first_main_page_hits_geolocated": geo.first_main_page_hits_geolocated,
    "main_page_hits_by_country": geo.main_page_hits_by_country,
    "unlocated_hits": geo.unlocated_hits,
    "unlocated_top_addresses": geo.unlocated_top_addresses,
    "daily_hits_by_country": geo.daily_hits_by_country,
    "block_countries": geo.block_countries,
    "network_countries": geo.network_countries,
    "country_hits_by_network": geo.country_hits_by_network,
    "country_hits_by_network_v6": geo.country_hits_by_network_v6,
    "enriched_hits": geo.enriched_hits,
    "lookup_block_disagreement": geo.lookup_block_disagreement,
    # user agents
    "os_hits": agents.os_hits,
    "unclassified_bot_agents": agents.unclassified_bot_agents,
    "unclassified_nonbot_agents": agents.unclassified_nonbot_agents,
    "bot_stats_monthly": agents.bot_stats_monthly,
    "bot_report": agents.bot_report,
    "os_bot_hits": agents.os_bot_hits,
    "top_agents": agents.top_agents,
    "crawler_share_by_hour": agents.crawler_share_by_hour,
    # attack forensics
    "attack_count": forensics.attack_count,
    "attack_sources": forensics.attack_sources,
    "attack_dates": forensics.attack_dates,
    "attack_requests": forensics.attack_requests,
    "attacker_other_requests": forensics.attacker_other_requests,
    "attack_timeline": forensics.attack_timeline,
    "attacker_countries_by_network": forensics.attacker_countries_by_network,
    # for editors
    "dead_links": editing.dead_links,
    "rising_pages": editing.rising_pages,
    # to hand on
    "traffic_cube": sharing.traffic_cube,
    "shareable_log": sharing.shareable_log,
    # articles
    "articles_by_month": articles.articles_by_month,
    "article_month_rejects": articles.article_month_rejects,
    "article_dump_load": articles.article_dump_load,
    "page_upkeep_report": articles.page_upkeep_report,
    # words
    "word_count_ranked": words.word_count_ranked,
    "word_top10_whitespace": words.word_top10_whitespace,
    "word_top10_regex": words.word_top10_regex,
    "word_top10_alpha": words.word_top10_alpha,
    "word_top20_cased": words.word_top20_cased,
    "word_top20_folded": words.word_top20_folded,
    "word_top20_h_prefix": words.word_top20_h_prefix,
    "word_top40_alnum": words.word_top40_alnum,
    "word_document_frequency": words.word_document_frequency,
    "book_keywords": words.book_keywords,
    "word_index": words.word_index,
    "merge_partial_counts": words.merge_partial_counts,
    "approx_top_words": words.approx_top_words,
    # exports
    "daily_hits_tsv_export": exports.daily_hits_tsv_export,
    "top_pages_keyed_json": exports.top_pages_keyed_json,
    "keyed_json_readback": exports.keyed_json_readback,
}
