"""Counting, ranking and set operators on small invented tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logsift.operators.relational import (
    count_by,
    count_by_period,
    distinct_values,
    first_k,
    sample_rows,
    sort_by_count,
    sort_by_key,
    split_totals,
    total,
)


def test_count_by_keeps_null_group_and_having(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "k string")
    assert sorted(count_by(df, "k").collect(), key=lambda r: str(r.k)) == sorted(
        [(None, 1), ("a", 2), ("b", 1)], key=lambda r: str(r[0])
    )
    assert [r.k for r in count_by(df, "k", having=F.col("n") > 1).collect()] == ["a"]


def test_count_by_period(spark):
    df = spark.createDataFrame(
        [(dt.date(2012, 1, 31),), (dt.date(2012, 1, 31),), (dt.date(2012, 3, 1),)], "d date"
    )
    assert sorted(tuple(r) for r in count_by_period(df, "d", "month").collect()) == [("2012-01", 2), ("2012-03", 1)]
    assert sorted(tuple(r) for r in count_by_period(df, "d", "day").collect()) == [
        (dt.date(2012, 1, 31), 2), (dt.date(2012, 3, 1), 1)
    ]


def test_split_totals_counts_null_flag_as_other(spark):
    df = spark.createDataFrame(
        [("m", True, 10), ("m", False, None), ("m", None, 5), ("x", False, None)], "month string, bot boolean, size bigint"
    )
    got = {r.month: tuple(r)[1:] for r in split_totals(df, ["month"], "bot", "size").collect()}
    assert got == {"m": (3, 1, 2, 15, 10, 5), "x": (1, 0, 1, None, 0, 0)}


def test_total_distinct_and_orders(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("a", 2)], "w string, n bigint")
    assert total(df).first().n == 4
    assert sorted(tuple(r) for r in distinct_values(df, "w", "n").collect()) == [("a", 2), ("b", 2), ("c", 5)]
    assert [r.w for r in sort_by_count(df, "n", "w").collect()] == ["c", "a", "a", "b"]
    assert [r.w for r in sort_by_key(df, "w").collect()] == ["a", "a", "b", "c"]
    assert [r.w for r in sort_by_key(df.repartition(3), "w", bounded=True).collect()] == ["a", "a", "b", "c"]
    assert [r.w for r in first_k(df, 2, "w").collect()] == ["a", "a"]
    assert [r.w for r in sample_rows(df, 3, "w").collect()] == ["a", "a", "b"]


def test_byte_totals_beyond_bigint_do_not_fail(spark):
    big = 9_000_000_000_000_000_000
    df = spark.createDataFrame([("m", True, big), ("m", True, big), ("n", False, 5)], "month string, bot boolean, size bigint")
    got = {r.month: (r.hits, r.bytes, r.bot_bytes) for r in split_totals(df, ["month"], "bot", "size").collect()}
    assert got == {"m": (2, None, None), "n": (1, 5, 0)}
