"""Log reports on a few made-up lines whose answers are worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from logsift.plans import forensics, traffic

SIGNATURE = "CHAR(45,113,55,45,90,45)"


def hit(ip: str, time: str, url: str, size: str = "10", agent: str = "Mozilla") -> str:
    return f'{ip} - - [{time}] "GET {url} HTTP/1.1" 200 {size} "-" "{agent}"'


# Made-up addresses, pages and an imitated attack.
LINES = [
    (1, hit("10.0.0.1", "01/Mar/2012:23:30:00 -0800", "/wiki/Tea")),
    (2, hit("10.0.0.1", "02/Mar/2012:00:10:00 -0800", "/wiki/Tea", size="-")),
    (3, hit("10.0.0.2", "02/Mar/2012:00:20:00 +0530", f"/wiki/Tea&q={SIGNATURE}")),
    (4, hit("10.0.0.2", "02/Mar/2012:00:21:00 +0530", "/wiki/Jam&q=CHAR(1)")),
    (5, hit("10.0.0.2", "02/Mar/2012:00:22:00 +0530", "/wiki/Jam", size="-")),
    (6, hit("10.0.0.3", "02/Mar/2012:05:00:00 -0030", "/wiki/Jam&q=CHAR(1)", agent="a Bot")),
    (6, hit("10.0.0.3", "02/Mar/2012:05:00:00 -0030", "/wiki/Jam&q=CHAR(1)", agent="a Bot")),
    (7, hit("10.0.0.3", "31/Feb/2012:05:00:00 -0800", "/wiki/Jam")),
    (8, ""),
]


@pytest.fixture()
def folder(spark, scratch) -> str:
    rows = [("logs/2012/03/a/access.log-20120303", n, line) for n, line in LINES]
    spark.createDataFrame(rows, "file string, line_no bigint, line string").write.parquet(f"{scratch}/access_lines.parquet")
    return scratch


def rows(df) -> set[tuple]:
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_days_are_those_written_at_any_offset(spark, folder):
    assert rows(traffic.daily_hits(spark, folder)) == {(date(2012, 3, 1), 1), (date(2012, 3, 2), 6)}


def test_one_time_parse_per_line(spark, folder):
    from logsift.plans import inputs

    plan = traffic.daily_hit_counts(inputs.hits(spark, folder))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("gettimestamp(") == 1


def test_attack_timeline(spark, folder):
    assert rows(forensics.attack_timeline(spark, folder)) == {("10.0.0.2", date(2012, 3, 2), 1, 1, 1)}


def test_attacker_other_requests(spark, folder):
    assert rows(forensics.attacker_other_requests(spark, folder)) == {("10.0.0.2", "GET /wiki/Jam&q=CHAR(1) HTTP/1.1")}


def test_replayed_lines(spark, folder):
    assert rows(traffic.replayed_lines(spark, folder)) == {("logs/2012/03/a/access.log-20120303", 6, 2, LINES[5][1])}


def test_bytes_by_page(spark, folder):
    assert rows(traffic.bytes_by_page(spark, folder)) == {("Tea", 3, 20, 1), ("Jam", 4, 30, 1)}


def test_human_top_pages(spark, folder):
    assert [tuple(r) for r in traffic.human_top_pages(spark, folder).collect()] == [("Tea", 3, 2), ("Jam", 2, 1)]
