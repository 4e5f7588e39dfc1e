"""Streaming jobs: restart from the checkpoint without loss or double counting."""

from __future__ import annotations

from collections import Counter

from logsift.operators.logs import parse_access_log
from logsift.plans.agents import clean_agents, monthly_bot_stats
from logsift.plans.traffic import daily_hit_counts
from logsift.streaming import jobs

# Invented log lines: valid ones on two days, a late line, a bad line.
LINE = '10.0.0.{n} - - [{day}/Dec/2012:{hh}:00:00 -0800] "GET /wiki/P{n} HTTP/1.1" 200 {n} "-" "{agent}"'


def wave(spark, rows, folder):
    spark.createDataFrame(rows, jobs.ACCESS_SCHEMA).coalesce(1).write.parquet(folder)


def make_rows(first, count, day, agent="Browser (Windows)"):
    return [("logs/2012/12/s/access.log-201212%s" % day, i, LINE.format(n=i, day=day, hh="10", agent=agent)) for i in range(first, first + count)]


def test_daily_hits_restart(spark, scratch):
    landing, ckpt, result = f"{scratch}/in", f"{scratch}/ckpt", f"{scratch}/out"
    a = make_rows(0, 5, "01") + [("logs/x/access.log-20121202", 99, "broken line")]
    b = make_rows(5, 3, "02") + make_rows(8, 2, "01")
    wave(spark, a, f"{landing}/w0")
    jobs.run(jobs.start_daily_hits(spark, landing, ckpt, result, max_files=1))
    wave(spark, b, f"{landing}/w1")
    jobs.run(jobs.start_daily_hits(spark, landing, ckpt, result, max_files=1))
    jobs.run(jobs.start_daily_hits(spark, landing, ckpt, result, max_files=1))
    got = {r.log_date.day: r.hits for r in jobs.daily_hits_table(spark, result).collect()}
    assert got == {1: 7, 2: 3}
    batch = spark.createDataFrame(a + b, jobs.ACCESS_SCHEMA)
    expected = {r.log_date.day: r.hits for r in daily_hit_counts(parse_access_log(batch, on_error="drop")).collect()}
    assert got == expected


def test_bot_stats_and_alerts_match_batch(spark, scratch):
    rows = make_rows(0, 4, "03", agent="SearchBot/1") + make_rows(4, 2, "04") + [("f", 50, "bad CHAR(45,113,55,45,90,45)")]
    rows.append(("f", 51, LINE.format(n=7, day="05", hh="09", agent="x").replace("/wiki/P7", "/x?id=CHAR(45,113,55,45,90,45)")))
    wave(spark, rows[:3], f"{scratch}/in/w0")
    wave(spark, rows[3:], f"{scratch}/in/w1")
    jobs.run(jobs.start_bot_stats(spark, f"{scratch}/in", f"{scratch}/c1", f"{scratch}/o1", max_files=1))
    got = jobs.bot_stats_table(spark, f"{scratch}/o1").collect()
    batch = spark.createDataFrame(rows, jobs.ACCESS_SCHEMA)
    expected = monthly_bot_stats(clean_agents(parse_access_log(batch))).collect()
    assert Counter(tuple(r) for r in got) == Counter(tuple(r) for r in expected)

    jobs.run(jobs.start_attack_alerts(spark, f"{scratch}/in", f"{scratch}/c2", f"{scratch}/o2", max_files=1))
    jobs.run(jobs.start_attack_alerts(spark, f"{scratch}/in", f"{scratch}/c2", f"{scratch}/o2", max_files=1))
    alerts = jobs.alerts_table(spark, f"{scratch}/o2").collect()
    assert sorted(r.line_no for r in alerts) == [50, 51]
    assert {r.line_no: r.ip for r in alerts} == {50: None, 51: "10.0.0.7"}


def test_word_counts_stream(spark, scratch):
    rows = [("b1", 1, "The cat, the dog."), ("b1", 2, ""), ("b2", 1, "A cat!")]
    spark.createDataFrame(rows[:2], jobs.BOOK_SCHEMA).write.parquet(f"{scratch}/in/w0")
    spark.createDataFrame(rows[2:], jobs.BOOK_SCHEMA).write.parquet(f"{scratch}/in/w1")
    jobs.run(jobs.start_word_counts(spark, f"{scratch}/in", f"{scratch}/c", f"{scratch}/o", max_files=1))
    got = {r.word: r.n for r in jobs.word_counts_table(spark, f"{scratch}/o").collect()}
    assert got == {"the": 2, "cat": 2, "dog": 1, "a": 1}


def test_compacted_snapshot_reads_only_later_batches(spark, scratch):
    from logsift.streaming.tables import compact, latest_rows

    landing, ckpt, result = f"{scratch}/in", f"{scratch}/ckpt", f"{scratch}/out"
    wave(spark, make_rows(0, 4, "01"), f"{landing}/w0")
    jobs.run(jobs.start_daily_hits(spark, landing, ckpt, result, max_files=1))
    compact(spark, result, ["log_date"], ["hits"], f"{scratch}/snap1")
    wave(spark, make_rows(4, 3, "01") + make_rows(7, 2, "02"), f"{landing}/w1")
    jobs.run(jobs.start_daily_hits(spark, landing, ckpt, result, max_files=1))
    full = {r.log_date.day: r.hits for r in jobs.daily_hits_table(spark, result).collect()}
    snap = latest_rows(spark, result, ["log_date"], ["hits"], snapshot_dir=f"{scratch}/snap1")
    assert {r.log_date.day: r.hits for r in snap.collect()} == full == {1: 7, 2: 2}
    compact(spark, result, ["log_date"], ["hits"], f"{scratch}/snap2", previous_snapshot=f"{scratch}/snap1")
    snap2 = latest_rows(spark, result, ["log_date"], ["hits"], snapshot_dir=f"{scratch}/snap2")
    assert {r.log_date.day: r.hits for r in snap2.collect()} == full


def test_tables_read_empty_before_any_rows(spark, scratch):
    import os

    os.makedirs(f"{scratch}/in")
    jobs.run(jobs.start_daily_hits(spark, f"{scratch}/in", f"{scratch}/ckpt", f"{scratch}/out"))
    assert jobs.daily_hits_table(spark, f"{scratch}/out").count() == 0
    wave(spark, make_rows(0, 2, "05"), f"{scratch}/in/w0")
    jobs.run(jobs.start_daily_hits(spark, f"{scratch}/in", f"{scratch}/ckpt", f"{scratch}/out"))
    assert [(r.log_date.day, r.hits) for r in jobs.daily_hits_table(spark, f"{scratch}/out").collect()] == [(5, 2)]


def test_alerts_read_empty_before_any_batch(spark, scratch):
    import os

    os.makedirs(f"{scratch}/in")
    jobs.run(jobs.start_attack_alerts(spark, f"{scratch}/in", f"{scratch}/ckpt", f"{scratch}/alerts"))
    assert jobs.alerts_table(spark, f"{scratch}/alerts").count() == 0
    wave(spark, [("f", 1, "x CHAR(45,113,55,45,90,45)"), ("f", 2, "y")], f"{scratch}/in/w0")
    jobs.run(jobs.start_attack_alerts(spark, f"{scratch}/in", f"{scratch}/ckpt", f"{scratch}/alerts"))
    assert [r.line_no for r in jobs.alerts_table(spark, f"{scratch}/alerts").collect()] == [1]


def test_snapshots_keep_later_batches(spark, scratch, monkeypatch):
    from logsift.streaming import tables

    result = f"{scratch}/totals"

    def put(batch, rows):
        spark.createDataFrame(rows, "day string, hits long").write.parquet(f"{result}/batch_id={batch}")

    put(0, [])
    tables.compact(spark, result, ["day"], ["hits"], f"{scratch}/empty")
    put(1, [("a", 1)])
    read = lambda snapshot: sorted(tuple(r) for r in tables.latest_rows(spark, result, ["day"], ["hits"], snapshot).collect())
    assert read(f"{scratch}/empty") == [("a", 1)]

    current = tables.latest_rows

    def late(*args, **kwargs):  # a batch lands while the snapshot is being made
        put(2, [("a", 5), ("b", 2)])
        return current(*args, **kwargs)

    monkeypatch.setattr(tables, "latest_rows", late)
    tables.compact(spark, result, ["day"], ["hits"], f"{scratch}/busy")
    monkeypatch.undo()
    assert read(f"{scratch}/busy") == [("a", 5), ("b", 2)]
