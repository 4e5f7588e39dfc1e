"""Laws between reports, approximate reports against exact answers, and plan shapes."""

from __future__ import annotations

from pyspark.sql import functions as F

from logsift.operators.logs import parse_access_log
from logsift.operators.words import word_counts
from logsift.plans import agents, forensics, geo, inputs, traffic, words
from logsift.sources.lines import read_table


def test_ingest_audit_laws(spark, sf001):
    (a,) = geo.ingest_audit(spark, sf001).collect()
    lines = read_table(spark, sf001, "access_lines")
    assert a.log_rows == lines.count()
    assert a.hits + a.invalid_lines == a.log_rows
    assert a.matched_hits + a.unmatched_hits == a.hits
    assert a.matched_hits == geo.hits_geolocated(spark, sf001).count()
    assert a.unmatched_hits == geo.unlocated_hits(spark, sf001).count()
    assert a.invalid_lines == traffic.access_log_rejects(spark, sf001).count()


def test_daily_and_status_totals(spark, sf001):
    daily = {r.log_date: r.hits for r in traffic.daily_hits(spark, sf001).collect()}
    status = {}
    for r in traffic.status_daily(spark, sf001).collect():
        status[r.log_date] = status.get(r.log_date, 0) + r.hits
    assert daily == status
    assert sum(r.hits for r in traffic.page_hits(spark, sf001).collect()) == sum(daily.values())
    per_country = {}
    for r in geo.daily_hits_by_country(spark, sf001).collect():
        per_country[r.country] = per_country.get(r.country, 0) + r.hits
    assert per_country == {r.country: r.hits for r in geo.country_hits(spark, sf001).collect()}


def test_bot_split_adds_up(spark, sf001):
    for r in agents.monthly_bot_stats(agents.cleaned_agents(spark, sf001)).collect():
        assert r.hits == r.bot_hits + r.nonbot_hits
    os_bot = sum(r.hits for r in agents.os_bot_hits(spark, sf001).collect())
    assert os_bot == inputs.hits(spark, sf001).count()


def test_late_lines_within_lines(spark, sf001):
    for r in traffic.late_lines_by_day(spark, sf001).collect():
        assert 0 <= r.late <= r.lines


def test_results_do_not_depend_on_row_order_or_partitions(spark, sf001):
    lines = read_table(spark, sf001, "access_lines")
    shuffled = lines.orderBy(F.rand(seed=3)).repartition(13)

    def daily(df):
        return sorted(tuple(r) for r in parse_access_log(df, on_error="drop").groupBy("log_date").count().collect())

    assert daily(lines) == daily(shuffled)
    prose = read_table(spark, sf001, "prose_lines")
    a = sorted(tuple(r) for r in word_counts(prose, "punct").collect())
    b = sorted(tuple(r) for r in word_counts(prose.orderBy(F.rand(seed=5)).repartition(7), "punct").collect())
    assert a == b


def test_approx_unique_addresses_within_five_percent(spark, sf001):
    approx = {r.log_date: (r.hits, r.addresses) for r in traffic.approx_daily_unique_addresses(spark, sf001).collect()}
    exact = {
        r.log_date: (r.hits, r.n)
        for r in inputs.hits(spark, sf001).groupBy("log_date").agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    for day, (hits, n) in exact.items():
        assert approx[day][0] == hits
        assert abs(approx[day][1] - n) <= 0.05 * n


def test_approx_top_words_bounds_on_corpus(spark, sf001):
    exact = {r.word: r.n for r in word_counts(read_table(spark, sf001, "prose_lines"), "punct").collect()}
    total = sum(exact.values())
    got = {r.word: r.n for r in words.approx_top_words(spark, sf001).collect()}
    assert {w for w, n in exact.items() if n > 0.001 * total} <= set(got)
    for w, n in got.items():
        assert exact[w] > 0.0005 * total
        assert exact[w] <= n <= exact[w] + 0.0005 * total


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_plans_use_bounded_take(spark, sf001):
    for df in (words.word_top10_regex(spark, sf001), traffic.top_urls_in_year(spark, sf001), agents.top_agents(spark, sf001)):
        plan = _plan(df)
        assert "TakeOrderedAndProject" in plan


def test_no_python_and_no_nested_loops_in_reports(spark, sf001):
    reports = [
        geo.country_hits(spark, sf001),
        geo.country_hits_by_network(spark, sf001),
        geo.lookup_block_disagreement(spark, sf001),
        forensics.attack_timeline(spark, sf001),
        traffic.page_first_seen(spark, sf001),
        words.word_document_frequency(spark, sf001),
    ]
    for df in reports:
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_folder_filter_reaches_the_scan(spark, sf001):
    plan = _plan(traffic.month_folder_daily_hits(spark, sf001))
    assert "StringStartsWith(file,logs/2012/12/)" in plan


def _report_lines(folder):
    import os

    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    lines = []
    for p in parts:
        with open(os.path.join(folder, p), encoding="utf-8") as f:
            lines += f.read().splitlines()
    return parts, lines


def test_written_reports_are_in_order(spark, sf001, scratch):
    words.word_count_ranked(spark, sf001, out_dir=f"{scratch}/wc")
    _, lines = _report_lines(f"{scratch}/wc")
    keys = [(-int(n), w.encode()) for n, w in (line.split("\t") for line in lines)]
    assert keys == sorted(keys) and len(lines) == len(set(lines))
    traffic.daily_hits_sorted(spark, sf001, out_dir=f"{scratch}/daily")
    parts, lines = _report_lines(f"{scratch}/daily")
    assert len(parts) == 1 and lines == sorted(lines)
    geo.main_page_hits_by_country(spark, sf001, out_dir=f"{scratch}/mp")
    parts, lines = _report_lines(f"{scratch}/mp")
    countries = [line.split("\t")[0].encode() for line in lines]
    assert len(parts) == 1 and countries == sorted(countries)


def test_utc_fields_do_not_depend_on_session_time_zone(spark, sf001):
    def run():
        months = sorted((tuple(r) for r in agents.bot_stats_monthly(spark, sf001).collect()), key=str)
        hourly = sorted(
            (r.epoch, r.hits)
            for r in traffic.hourly_hits_utc(spark, sf001).select(F.unix_seconds("hour").alias("epoch"), "hits").collect()
        )
        daily = sorted(tuple(r) for r in traffic.daily_hits(spark, sf001).collect())
        return months, hourly, daily

    utc = run()
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == other


def test_scans_read_only_needed_columns_and_push_filters(spark, sf001):
    plan = _plan(geo.country_hits(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan.replace("\n", " ") or "struct<line:string>" in plan
    sig = _plan(forensics.attack_count(spark, sf001))
    assert "StringContains(line,CHAR(45,113,55,45,90,45))" in sig
    wc = _plan(words.word_top10_regex(spark, sf001))
    assert "struct<line:string>" in wc and "book" not in wc.split("ReadSchema")[-1].split("\n")[0]
