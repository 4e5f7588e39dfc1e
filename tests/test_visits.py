"""Visits split at 30 minutes of inactivity, on invented hits."""

from __future__ import annotations

import datetime as dt

from logsift.plans.traffic import visits

T0 = dt.datetime(2012, 5, 1, 10, 0, 0)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def run(spark, rows):
    df = spark.createDataFrame([(ip, at(s)) for ip, s in rows], "ip string, ts timestamp")
    return sorted((r.ip, r.start_ts, r.end_ts, r.hits) for r in visits(df).collect())


def test_gap_of_exactly_thirty_minutes_continues(spark):
    got = run(spark, [("a", 0), ("a", 1800), ("a", 3601), ("a", 3601)])
    assert got == [("a", at(0), at(1800), 2), ("a", at(3601), at(3601), 2)]


def test_long_visit_spans_many_buckets_and_addresses_stay_apart(spark):
    chain = [("hot", s) for s in range(0, 20000, 600)]
    got = run(spark, chain + [("b", 100), ("b", 5000)])
    assert got == [
        ("b", at(100), at(100), 1),
        ("b", at(5000), at(5000), 1),
        ("hot", at(0), at(19800), len(chain)),
    ]


def test_visit_window_sees_one_row_per_bucket(spark):
    df = spark.createDataFrame([("a", at(0))], "ip string, ts timestamp")
    plan = visits(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.rindex("Aggregate")
