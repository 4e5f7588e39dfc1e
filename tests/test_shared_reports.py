"""Reports for editors, dashboards and outside researchers, on log lines made up for the tests."""

from __future__ import annotations

import hashlib
import hmac
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import duck, rows_of, sql_rows
from logsift.plans import completeness, editing, sharing, words
from logsift.plans.reference_sql import SHAREABLE_LOG


def hit(ip, day, url="/wiki/A", status=200, referrer="-", agent="Mozilla (Windows)", clock="10:00:00", size=10):
    return f'{ip} - - [{day}:{clock} +0000] "GET {url} HTTP/1.1" {status} {size} "{referrer}" "{agent}"'


def folder(spark, scratch, lines, lookup=()):
    """A data folder whose log holds ``lines``: texts, or (file, line_no, text)."""
    rows = [x if isinstance(x, tuple) else ("logs/n/access.log-20120101", i, x) for i, x in enumerate(lines, 1)]
    spark.createDataFrame(rows, "file string, line_no bigint, line string").write.parquet(f"{scratch}/access_lines.parquet")
    spark.createDataFrame([("f", x) for x in lookup], "file string, line string").write.parquet(f"{scratch}/ip_lookup_lines.parquet")
    return scratch


def test_missing_files_and_lines(spark, scratch):
    rows = [("logs/a/access.log-20120228", n, "any text") for n in (1, 2, 2, 5, 0, -3)]
    rows += [("logs/a/access.log-20120301", 1, None), ("old/a/access.log-20120301", 3, "x")]
    rows += [("logs/b/access.log-20120229", 1, "x"), ("logs/b/access.log-20120230", 1, "x"), ("logs/b/access.log-20120302.gz", 1, "x"), ("access.log-20120302", 1, "x")]
    got = {(r.server, r.file_date.day): (r.files, r.lines, r.missing_lines) for r in completeness.log_completeness(spark, folder(spark, scratch, rows)).collect()}
    assert got == {("a", 28): (1, 3, 2), ("a", 29): (0, 0, None), ("a", 1): (2, 2, 2), ("b", 29): (1, 1, 0), ("b", 1): (0, 0, None)}


def test_a_mended_link_is_not_dead(spark, scratch):
    day = "05/Jan/2012"
    lines = [
        hit("1", day, "/gone", 404, "http://x/", clock="09:00:00"), hit("2", day, "/gone", 404, "http://x/", clock="11:00:00"),
        hit("2", day, "/gone", 404, "-"), hit("2", day, "/gone", 404, "http://y/", clock="08:00:00"),
        hit("1", day, "/back", 404, "http://x/", clock="09:00:00"), hit("1", day, "/back", "-", clock="09:00:00"),
        hit("1", day, "/lost", 200, clock="09:00:00"), hit("1", day, "/lost", 404, "http://x/", clock="08:00:00"), hit("1", day, "/lost", 404, "http://x/", clock="09:00:01"),
    ]
    rows = editing.dead_links(spark, folder(spark, scratch, lines)).collect()
    got = {(r.url, r.referrer): (r.hits, (r.last_ts - r.first_ts).seconds) for r in rows}
    assert got == {("/gone", "http://x/"): (2, 7200), ("/gone", "http://y/"): (1, 0), ("/lost", "http://x/"): (1, 0)}


def test_pages_that_gain_readers(spark, scratch):
    def hits(page, month, n, agent="Mozilla"):
        return [hit("1", f"05/{month}", f"/wiki/{page}", agent=agent)] * n

    lines = hits("A", "Dec/2011", 3) + hits("A", "Jan/2012", 5) + hits("B", "Jan/2012", 2) + hits("C", "Jan/2012", 9, "Robot") + hits("A", "Mar/2012", 1)
    got = [tuple(r) for r in editing.rising_pages(spark, folder(spark, scratch, lines)).orderBy("month", "rank").collect()]
    assert got == [("2012-01", 1, "A", 5, 3, 2), ("2012-01", 2, "B", 2, 0, 2), ("2012-03", 1, "A", 1, 0, 1)]


def test_traffic_cube_holds_every_mix(spark, scratch):
    lines = [hit("1", "05/Jan/2012"), hit("1", "05/Feb/2012", size="-"), hit("2", "06/Feb/2012", agent="A bot", size=7)]
    rows = sharing.traffic_cube(spark, folder(spark, scratch, lines, ["1\tChile"])).collect()
    got = {tuple(r)[:4]: tuple(r)[4:] for r in rows}
    assert len(got) == len(rows)
    assert got[None, None, None, None] == (3, 17, 2) and got["2012-02", None, None, None] == (2, 7, 2)
    assert got[None, "Chile", None, None] == (2, 10, 1) and got[None, "", "", True] == (1, 7, 1)
    assert ("2012-01", "", None, None) not in got


def test_pseudonyms_are_keyed_digests(spark):
    names = ["10.0.0.1", "", "é"]
    got = spark.createDataFrame([(n,) for n in names], "ip string").select(sharing.pseudonym(F.col("ip"), b"made-up secret")).collect()
    assert [r[0] for r in got] == [hmac.new(b"made-up secret", n.encode(), hashlib.sha256).hexdigest() for n in names]
    with pytest.raises(ValueError):
        sharing.pseudonym(F.col("ip"), b"x" * 65)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_released_log_equals_sql_under_its_pseudonyms(spark, data_root, data):
    secret = b"made-up secret"
    df = sharing.shareable_log(spark, f"{data_root}/{data}", secret=secret)
    _, expected = sql_rows(duck(f"{data_root}/{data}"), SHAREABLE_LOG)
    hidden = [(hmac.new(secret, r[0].encode(), hashlib.sha256).hexdigest(), *r[1:]) for r in expected]
    assert Counter(rows_of(df.collect())) == Counter(hidden)


def test_rare_values_are_hidden(spark, scratch):
    lines = [hit(f"10.0.0.{i}", "05/Jan/2012", "/wiki/Common") for i in range(5)]
    lines += [hit(f"10.0.0.{i % 4}", "05/Jan/2012", "/wiki/Rare") for i in range(9)]
    data = folder(spark, scratch, lines, [f"10.0.0.{i}\t{'Chile' if i else 'Peru'}" for i in range(9)])
    rows = sharing.shareable_log(spark, data, f"{scratch}/out").collect()
    visitors = defaultdict(set)
    for r in rows:
        visitors[r.page].add(r.visitor)
    assert len(rows) == 14 and {k: len(v) for k, v in visitors.items()} == {"Common": 5, None: 4}
    assert {r.country for r in rows} == {None}  # only four visitors come from Chile
    again = sharing.shareable_log(spark, data).select("visitor").distinct().collect()
    assert not {r.visitor for r in rows} & {r.visitor for r in again}  # each release has its own secret
    assert not any("10.0.0." in str(r) for r in rows)


def test_word_index_is_laid_out_by_word(spark, scratch):
    rows = [("b", 2, "The cat, the hat"), ("b", 1, "the end"), ("b", 1, "the end"), ("c", 7, "THE"), ("c", 8, None)]
    rows += [("d", n, f"word{n:04}") for n in range(2000)]
    spark.createDataFrame(rows, "book string, line_no bigint, line string").write.parquet(f"{scratch}/prose_lines.parquet")
    with_aqe = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # such a small index would be one file
    try:
        index = words.word_index(spark, scratch, f"{scratch}/index")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", with_aqe)
    found = index.filter("word = 'the'")
    assert {(r.book, r.n, tuple(r.lines)) for r in found.collect()} == {("b", 4, (1, 2)), ("c", 1, (7,))}
    files = index.groupBy(F.input_file_name().alias("file")).agg(F.min("word").alias("low"), F.max("word").alias("high")).orderBy("low").collect()
    assert len(files) > 4 and all(a.high <= b.low for a, b in zip(files, files[1:]))
    assert "EqualTo(word,the)" in found._jdf.queryExecution().executedPlan().toString()
