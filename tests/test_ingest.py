"""Ingest writes a month-partitioned table, a quarantine and an audit, and replaces on rerun."""

from __future__ import annotations

import os

from logsift.plans.ingest import ingest_lines, read_audit, read_ingested, read_quarantine

# Invented lines: two valid months and one broken line.
ROWS = [
    ("logs/2012/11/s/access.log-20121201", 1, '10.0.0.1 - - [30/Nov/2012:10:00:00 -0800] "GET / HTTP/1.1" 200 1 "-" "a"'),
    ("logs/2012/11/s/access.log-20121201", 2, '10.0.0.2 - - [01/Dec/2012:01:00:00 -0800] "GET / HTTP/1.1" 200 - "-" "b"'),
    ("logs/2012/11/s/access.log-20121201", 3, "truncated 10.0.0.3 - -"),
]


def test_ingest_outputs_and_rerun(spark, scratch):
    lines = spark.createDataFrame(ROWS, "file string, line_no bigint, line string")
    out = f"{scratch}/ingest"
    audit = ingest_lines(spark, lines, out)
    assert audit == {"rows_read": 3, "valid": 2, "quarantined": 1}
    audit = ingest_lines(spark, lines, out)
    table = read_ingested(spark, out)
    assert table.count() == 2
    assert {r.month for r in table.collect()} == {"2012-11", "2012-12"}
    folders = sorted(p for p in os.listdir(f"{out}/data/kind=valid") if p.startswith("month="))
    assert folders == ["month=2012-11", "month=2012-12"]
    assert [(r.line_no, r.line) for r in read_quarantine(spark, out).collect()] == [(3, ROWS[2][2])]
    (a,) = read_audit(spark, out).collect()
    assert (a.rows_read, a.valid, a.quarantined) == (3, 2, 1)


def test_reports_run_on_the_ingested_table(spark, sf001, scratch):
    from logsift.plans import inputs, traffic
    from logsift.operators import geo

    ingest_lines(spark, inputs.access_lines(spark, sf001), f"{scratch}/typed")
    hits = read_ingested(spark, f"{scratch}/typed")
    assert sorted(tuple(r) for r in traffic.daily_hit_counts(hits).collect()) == sorted(
        tuple(r) for r in traffic.daily_hit_counts(inputs.hits(spark, sf001)).collect()
    )
    lookup = inputs.lookup(spark, sf001)
    assert sorted(tuple(r) for r in geo.country_hits(hits, lookup).collect()) == sorted(
        tuple(r) for r in geo.country_hits(inputs.hits(spark, sf001), lookup).collect()
    )
    december = hits.filter(hits.month == "2012-12")
    explained = spark._jvm.PythonSQLUtils.explainString(december._jdf.queryExecution(), "formatted")
    scan = explained[explained.index("Scan parquet"):]
    assert "PartitionFilters:" in scan and "(month#" in scan and "(kind#" in scan


def test_ingest_when_one_kind_is_empty(spark, scratch):
    good = spark.createDataFrame(ROWS[:2], "file string, line_no bigint, line string")
    assert ingest_lines(spark, good, f"{scratch}/good") == {"rows_read": 2, "valid": 2, "quarantined": 0}
    assert read_ingested(spark, f"{scratch}/good").count() == 2
    assert read_quarantine(spark, f"{scratch}/good").count() == 0
    bad = spark.createDataFrame(ROWS[2:], "file string, line_no bigint, line string")
    assert ingest_lines(spark, bad, f"{scratch}/bad") == {"rows_read": 1, "valid": 0, "quarantined": 1}
    assert read_ingested(spark, f"{scratch}/bad").count() == 0
    assert [r.line_no for r in read_quarantine(spark, f"{scratch}/bad").collect()] == [3]


def test_line_tables_are_read_recursively(spark, scratch):
    from logsift.sources.lines import read_line_table

    df = spark.createDataFrame(ROWS, "file string, line_no bigint, line string")
    df.limit(1).write.parquet(f"{scratch}/tree/2012/11/a")
    df.filter("line_no > 1").write.parquet(f"{scratch}/tree/2013/x/y/b")
    assert read_line_table(spark, f"{scratch}/tree", recursive=True).count() == 3


def test_a_new_load_replaces_every_month(spark, scratch):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for row in ROWS[:2]:
            ingest_lines(spark, spark.createDataFrame([row], "file string, line_no bigint, line string"), f"{scratch}/months")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.month for r in read_ingested(spark, f"{scratch}/months").collect()] == ["2012-12"]


def test_bytes_beyond_bigint_are_unknown(spark, scratch):
    from logsift.plans.traffic import bytes_by_page

    # Invented lines: two hits whose sizes add up to more than a BIGINT holds, and one of unknown size.
    line = '10.0.0.1 - - [30/Nov/2012:10:00:00 -0800] "GET /wiki/{} HTTP/1.1" 200 {} "-" "a"'
    rows = [("f", i, line.format(*x)) for i, x in enumerate([("Big", 9 * 10**18), ("Big", 9 * 10**18), ("None", "-"), ("Small", 7)])]
    spark.createDataFrame(rows, "file string, line_no bigint, line string").write.parquet(f"{scratch}/access_lines.parquet")
    assert {r.wikipage: r.bytes for r in bytes_by_page(spark, scratch).collect()} == {"Big": None, "None": 0, "Small": 7}


def test_lines_of_two_layouts(spark, scratch):
    from logsift.operators.logs import COMBINED, COMMON
    from logsift.plans.ingest import LAYOUT_COLUMNS

    # Invented lines: common layout with and without trailing spaces, an impossible day, other text at the end.
    common = '10.0.0.1 - bob [{}/Nov/2012:10:00:00 -0800] "GET /wiki/A HTTP/1.1" 404 -{}'
    lines = [ROWS[0][2], common.format("30", ""), common.format("30", "  "), common.format("31", ""), common.format("30", " x"), common.format("30", "\n"), "", common.format("30", ' "-"')]
    rows = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file string, line_no bigint, line string")
    assert ingest_lines(spark, rows, f"{scratch}/two", (COMBINED, COMMON)) == {"rows_read": 8, "valid": 3, "quarantined": 5}
    table = {r.line_no: r for r in read_ingested(spark, f"{scratch}/two", LAYOUT_COLUMNS).collect()}
    assert {i: r.layout for i, r in table.items()} == {0: "combined", 1: "common", 2: "common"}
    r = table[1]
    assert (r.user, r.status, r.size, r.referrer, r.agent, r.wikipage, str(r.log_date)) == ("bob", 404, None, None, None, "A", "2012-11-30")
    assert sorted(r.line for r in read_quarantine(spark, f"{scratch}/two").collect()) == sorted(lines[3:])
