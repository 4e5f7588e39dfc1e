"""The article dump and pages without articles, on rows made up for the test."""

from __future__ import annotations

from datetime import datetime

from logsift.plans.articles import article_dump_load, page_upkeep_report


def line(page, updated, title="T", namespace="0", length="5", redirect="0", body="text"):
    return "\t".join([page, title, updated, namespace, length, redirect, body])


def test_article_dump_keeps_the_latest_row_of_each_page(spark, scratch):
    good = [
        line("1", "2012-01-02 03:04:05", body="old"), line("1", "2012-01-02T03:04:06Z", body="new\twith\ttabs "), line("1", "03/01/2013", body="undated"),
        line("2", "\\N", body="a"), line("2", "0000-00-00 00:00:00", body="b"), line("2", "\\N", body="a"),
        line("-3", "2012-02-30 00:00:00", redirect="1"), line("4", "2012-02-29 00:00:00", title=" x "), line("4", "2012-02-29 00:00:00", title=" y "),
    ]
    bad = ["", "5\tT", line("x", "2012-01-02 03:04:05"), line("99999999999999999999", ""), line("6", "", redirect="2"), line("7", "", length=""), "8\tT\t\t0\t5\t0", line("9\n", "")]
    spark.createDataFrame([("f", x) for x in [*good, *bad, bad[1]]], "file string, line string").write.parquet(f"{scratch}/article_lines.parquet")
    got = {r.page_id: r for r in article_dump_load(spark, scratch, f"{scratch}/out").collect()}
    assert set(got) == {1, 2, -3, 4}
    assert (got[1].updated, got[1].body) == (datetime(2012, 1, 2, 3, 4, 6), "new\twith\ttabs ")
    assert (got[2].updated, got[2].body) == (None, "a")  # "\N" is the greater line
    assert (got[-3].updated, got[-3].redirect, got[4].title, got[4].redirect) == (None, True, " y ", False)
    assert sorted(r.line for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()) == sorted([*bad, bad[1]])


def test_pages_and_their_articles(spark, scratch):
    hit = '10.0.0.1 - - [30/Nov/2012:10:00:00 -0800] "GET /wiki/{} HTTP/1.1" 200 5 "-" "x"'
    pages = ["Old", "Old", "Missing", "old", "Undated", ""]
    spark.createDataFrame([("f", i, hit.format(p)) for i, p in enumerate(pages)], "file string, line_no bigint, line string").write.parquet(f"{scratch}/access_lines.parquet")
    articles = [line("1", "2010-01-01 00:00:00", "Old"), line("1", "2011-01-01 00:00:00", "Old"), line("1", "2012-01-01T00:00:00Z", "Old"), "2\tUndated", "3", line("4", "2010-01-01 00:00:00", "Unread")]
    spark.createDataFrame([("f", x) for x in articles], "file string, line string").write.parquet(f"{scratch}/article_lines.parquet")
    assert {tuple(r) for r in page_upkeep_report(spark, scratch).collect()} == {
        ("Old", 2, True, datetime(2011, 1, 1)), ("Missing", 1, False, None), ("old", 1, False, None), ("Undated", 1, True, None)
    }
