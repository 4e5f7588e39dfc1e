"""Operating-system and bot classification of invented user agents."""

from __future__ import annotations

from pyspark.sql import functions as F

from logsift.functions.accesslog import is_bot, os_family, referrer_host


def test_os_and_bot_rules(spark):
    agents = ["Phone (like Mac OS X; Windows)", "Android Linux", "iPhone like Mac OS X", "Search Robot", "ExampleSpider", "BOT", None, ""]
    df = spark.createDataFrame([(a,) for a in agents], "agent string")
    got = [(r.os, r.bot) for r in df.select(os_family(F.col("agent")).alias("os"), is_bot(F.col("agent")).alias("bot")).collect()]
    assert got == [("windows", False), ("linux", False), ("mac", False), ("", True), ("", False), ("", True), (None, None), ("", False)]


def test_referrer_hosts(spark):
    refs = ["http://Wiki.Example.org/wiki/X", "https://a.example.com:8080/x", "https://b.example.com?q=1", "-", "ftp://c", "android-app://x"]
    df = spark.createDataFrame([(r,) for r in refs], "r string")
    got = [r.h for r in df.select(referrer_host(F.col("r")).alias("h")).collect()]
    assert got == ["wiki.example.org", "a.example.com", "b.example.com", None, None, None]
