"""Edge cases of the access-log grammar, written as small invented lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logsift.operators.logs import parse_access_log, rejects

# Made-up log line; the cases below change one thing each.
BASE = '192.0.2.1 - sam [31/Dec/2012:20:00:00 -0800] "GET /wiki/Main_Page HTTP/1.1" 200 512 "-" "Browser/1.0 (X11; Linux)"'


def parse_one(spark, line, **kw):
    df = spark.createDataFrame([("f", 1, line)], "file string, line_no bigint, line string")
    return parse_access_log(df, **kw).collect()


def test_base_line(spark):
    (r,) = parse_one(spark, BASE)
    assert r.is_valid and r.user == "sam" and r.ip == "192.0.2.1"
    assert r.log_date == dt.date(2012, 12, 31) and r.log_time == "20:00:00"
    assert r.ts == dt.datetime(2013, 1, 1, 4, 0, 0)
    assert (r.method, r.url, r.protocol, r.status, r.size) == ("GET", "/wiki/Main_Page", "HTTP/1.1", 200, 512)
    assert r.wikipage == "Main_Page" and r.agent == "Browser/1.0 (X11; Linux)"


def test_trailing_space_and_extra_fields(spark):
    a = parse_one(spark, BASE + " ")[0]
    b = parse_one(spark, BASE + ' "extra" 7')[0]
    assert a.is_valid and b.is_valid and a.agent == b.agent == "Browser/1.0 (X11; Linux)"


@pytest.mark.parametrize(
    "change, field, value",
    [
        ((" 512 ", " - "), "size", None),
        (('"GET /wiki/Main_Page HTTP/1.1"', '"-"'), "url", ""),
        (('"GET /wiki/Main_Page HTTP/1.1"', '"GET /x"'), "protocol", None),
        (("/wiki/Main_Page", "/index.php?title=Tools&action=edit"), "wikipage", "Tools"),
        (("/wiki/Main_Page", "/wiki/Tools?x=1"), "wikipage", "Tools?x=1"),
        (("/wiki/Main_Page", "/wiki/"), "wikipage", None),
        (("/wiki/Main_Page", "/logo.png"), "wikipage", None),
        (("192.0.2.1", "2001:db8::1"), "ip", "2001:db8::1"),
    ],
)
def test_single_changes(spark, change, field, value):
    (r,) = parse_one(spark, BASE.replace(*change))
    assert r.is_valid
    assert getattr(r, field) == value


def test_request_dash_has_no_page(spark):
    (r,) = parse_one(spark, BASE.replace('"GET /wiki/Main_Page HTTP/1.1"', '"-"'))
    assert r.method == "-" and r.wikipage is None


@pytest.mark.parametrize(
    "line",
    [
        BASE.replace("31/Dec/2012", "31/Feb/2012"),
        BASE.replace("31/Dec/2012", "00/Dec/2012"),
        BASE.replace("2012", "2O12"),
        BASE.replace("31/Dec", "1/Dec"),
        "",
        "garbage",
        BASE[:60],
        '192.0.2.1 - - [31/Dec/2012:20:00:00 -0800] "GET / HTTP/1.1" 200 512',
        "\u0000 " + BASE,
    ],
)
def test_invalid_lines(spark, line):
    (r,) = parse_one(spark, line)
    assert r.is_valid is False
    assert r.ip is None and r.ts is None and r.log_date is None and r.line == line


def test_escaped_quote_in_agent_does_not_reject(spark):
    line = BASE.replace('"Browser/1.0 (X11; Linux)"', '"Browser \\"X\\" 1.0"')
    (r,) = parse_one(spark, line)
    assert r.is_valid


def test_nul_inside_tail_takes_exact_path(spark):
    (r,) = parse_one(spark, BASE + " \u0000tail")
    assert r.is_valid and r.agent == "Browser/1.0 (X11; Linux)"


def test_nul_inside_address_is_part_of_it(spark):
    (r,) = parse_one(spark, "\u0000" + BASE)
    assert r.is_valid and r.ip == "\u0000192.0.2.1" and r.wikipage == "Main_Page"


def test_on_error_modes(spark):
    df = spark.createDataFrame([("f", 1, BASE), ("f", 2, "garbage")], "file string, line_no bigint, line string")
    assert parse_access_log(df, on_error="drop").count() == 1
    assert [r.line_no for r in rejects(df).collect()] == [2]
    with pytest.raises(Exception, match="invalid access-log line"):
        parse_access_log(df, on_error="fail").collect()


def test_parse_plan_has_no_python_and_one_grammar_pass(spark):
    df = spark.createDataFrame([("f", 1, BASE)], "file string, line_no bigint, line string")
    q = parse_access_log(df, on_error="drop").filter(F.col("wikipage") == "Main_Page").groupBy("log_date").count()
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan
    optimized = q._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("regexp_replace") == 1
