"""Tokenizer rules and word-count operators on small invented text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logsift.functions.tokenize import tokens
from logsift.operators.relational import merge_counts, top_k
from logsift.operators.words import document_frequency, heavy_hitters, word_counts
from logsift.plans.words import word_count_ranked

TEXT = "The cat's well-fed, (the) 42 [Exit.]"

EXPECTED = {
    ("whitespace", True): ["the", "cat's", "well-fed,", "(the)", "42", "[exit.]"],
    ("punct", True): ["the", "cat", "s", "well", "fed", "the", "42", "[exit"],
    ("word", True): ["the", "cat's", "well", "fed", "the", "42", "exit"],
    ("alpha", True): ["the", "cats", "wellfed", "the", "", "exit"],
    ("delims", False): ["The", "cat's", "well-fed", "the", "42", "[Exit.]"],
    ("delims", True): ["the", "cat's", "well-fed", "the", "42", "[exit.]"],
    ("alnum", True): ["the", "cats", "wellfed", "the", "42", "exit"],
}


@pytest.mark.parametrize("mode, lowercase", sorted(EXPECTED))
def test_token_rules(spark, mode, lowercase):
    df = spark.createDataFrame([(TEXT,)], "line string")
    (row,) = df.select(tokens(F.col("line"), mode, lowercase).alias("t")).collect()
    assert row.t == EXPECTED[(mode, lowercase)]


@pytest.mark.parametrize("mode", ["whitespace", "punct", "word", "alpha", "delims", "alnum"])
def test_empty_null_and_line_breaks(spark, mode):
    df = spark.createDataFrame([(None,), ("",), ("a\nb",)], "line string")
    counts = {r.word: r.n for r in word_counts(df, mode).collect()}
    assert counts == {"a": 1, "b": 1}


def test_unicode_lowercase_and_ascii_classes(spark):
    # U+0130 lowercases to i + U+0307; the word rule splits at non-ASCII letters.
    df = spark.createDataFrame([("İstanbul straße",)], "line string")
    ws = df.select(tokens(F.col("line"), "whitespace").alias("t")).first().t
    assert ws == ["i̇stanbul", "straße"]
    wd = df.select(tokens(F.col("line"), "word").alias("t")).first().t
    assert wd == ["stanbul", "stra", "e"]


def test_top_k_ties(spark):
    df = spark.createDataFrame([("a", 2), ("b", 2), ("c", 1)], "word string, n bigint")
    assert top_k(df, 1, F.col("n").desc(), F.col("word").desc()).first().word == "b"
    assert top_k(df, 1, F.col("n").desc(), F.col("word").asc()).first().word == "a"


def test_top_k_is_global_over_partitions(spark):
    df = spark.range(60).repartition(4).withColumnRenamed("id", "n")
    assert top_k(df, 50, F.col("n").asc()).count() == 50


def test_merge_counts_skips_bad_counts(spark):
    rows = [("a", "2"), ("a", "x"), ("a", "3"), ("b", "x"), ("c", " 7 "), ("c", "-3"), ("d", "7.5"), ("e", "")]
    df = spark.createDataFrame(rows, "word string, count string")
    got = {r.word: r.n for r in merge_counts(df, "word", "count").collect()}
    assert got == {"a": 5, "c": 4}


def test_document_frequency(spark):
    df = spark.createDataFrame([("b1", "x y x"), ("b2", "x"), ("b2", "z")], "book string, line string")
    got = {r.word: (r.books, r.n) for r in document_frequency(df, "word", "book").collect()}
    assert got == {"x": (2, 3), "y": (1, 1), "z": (1, 1)}


def test_heavy_hitters_bounds_against_exact_counts(spark, scratch):
    # Zipf-like invented corpus: word wK appears about 2000/K times.
    lines = []
    for k in range(1, 400):
        lines += [f"w{k}"] * max(1, 2000 // k)
    df = spark.createDataFrame([(w,) for w in lines], "line string").repartition(5)
    exact = {r.word: r.n for r in word_counts(df, "punct").collect()}
    total = sum(exact.values())
    support, error = 0.01, 0.005
    got = {r.word: r.n for r in heavy_hitters(df, "punct", support, error, f"{scratch}/summary").collect()}
    for w, n in exact.items():
        if n > support * total:
            assert w in got
    for w, n in got.items():
        assert exact[w] > (support - error) * total
        assert exact[w] <= n <= exact[w] + error * total


def test_ranked_words_keep_a_leading_byte_order_mark(spark, scratch):
    # Made-up book that starts with U+FEFF, as many text files do.
    rows = [("vol", 1, "﻿project"), ("vol", 2, "﻿project"), ("vol", 3, "project")]
    spark.createDataFrame(rows, "book string, line_no bigint, line string").write.parquet(f"{scratch}/prose_lines.parquet")
    got = [tuple(r) for r in word_count_ranked(spark, scratch).collect()]
    assert got == [("﻿project", 2), ("project", 1)]


def test_heavy_hitters_stay_in_the_jvm(spark, scratch):
    df = spark.createDataFrame([("a b a",)], "line string")
    got = heavy_hitters(df, "punct", 0.01, 0.005, f"{scratch}/summary")
    assert {tuple(r) for r in got.collect()} == {("a", 2), ("b", 1)}
    assert "Python" not in got._jdf.queryExecution().toString()


def test_keywords_of_each_book(spark):
    from math import log

    from logsift.operators.words import keywords

    # Made-up lines: "the" is in every book, b and c tie in the first, and the last book has no words.
    lines = [("x", "the b c the"), ("x", "c b a"), ("y", "the A a"), ("z", "the"), ("-", "...")]
    df = spark.createDataFrame(lines, "book string, line string")
    got = keywords(df, "word", "book", k=2)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("x", 1, "b", 2, 1, round(2 * log(4), 6)), ("x", 2, "c", 2, 1, round(2 * log(4), 6)),
        ("y", 1, "a", 2, 2, round(2 * log(2), 6)), ("y", 2, "the", 1, 3, round(log(4 / 3), 6)), ("z", 1, "the", 1, 3, round(log(4 / 3), 6)),
    ]
    plan = spark._jvm.PythonSQLUtils.explainString(got._jdf.queryExecution(), "simple")
    assert "WindowGroupLimit" in plan[plan.index("Exchange"):]
