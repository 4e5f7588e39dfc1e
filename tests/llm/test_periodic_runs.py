"""Periodic runs against a brute-force search.  All texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np

from logsift.llm import periodic_runs


def runs_by_brute_force(words, periods=4, least=6):
    """Every longest stretch of each period, without those that a smaller period explains."""
    found = {}
    for p in range(1, len(words) // periods + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(least, periods * p):
                found.setdefault((i, j + p - i), p)
            i = max(j, i) + 1
    return sorted((start, length, p) for (start, length), p in found.items())


def collapsed_by_brute_force(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def made_up_words(rng, size):
    words = []
    while len(words) < size:
        if rng.random() < 0.4:
            words += [rng.choice("abc") for _ in range(rng.randint(1, 40))] * rng.randint(1, 9)
        else:
            words += [rng.choice("abcdefgh") for _ in range(rng.randint(0, 60))]
    return words[:size]


def test_runs_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [made_up_words(rng, rng.choice([0, 1, 5, 6, 7, 30, 200, 700])) for _ in range(150)] + [["a"] * n for n in (5, 6, 31, 500)]
    rows = [(i, "\t".join(t)) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    for i, words in enumerate(texts):
        expected = runs_by_brute_force(words)
        assert [tuple(r) for r in got[i].runs] == expected
        assert got[i].collapsed == collapsed_by_brute_force(words, expected)


def test_common_words_of_suffixes():
    rng = np.random.default_rng(1)
    words = np.append(np.tile(rng.integers(1, 3, 70), 12), 0)
    words[[333, 500]] = 7
    one = rng.integers(0, len(words) - 1, 3000)
    other = np.minimum(one + rng.choice([1, 31, 70, 140, 210], 3000), len(words) - 1)
    pairs = one < other
    one, other = one[pairs], other[pairs]
    expected = [next(k for k in range(len(words)) if words[i + k] != words[j + k]) for i, j in zip(one, other)]
    assert periodic_runs.Suffixes(words).common(one, other).tolist() == expected


def test_odd_rows_and_taken_names(spark):
    rows = [(1, None, "x"), (1, "", "y"), (None, "a b " * 4, "z"), (None, "a b " * 4, "z"), (2, " \v  \f", "w")]
    got = periodic_runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"))
    assert got.columns == ["doc_id", "text", "runs", "runs_", "collapsed"]
    assert [(r.runs, [tuple(x) for x in r.runs_], r.collapsed) for r in got.collect()] == [
        ("x", [], ""), ("y", [], ""), ("z", [(0, 8, 2)], "a b"), ("z", [(0, 8, 2)], "a b"), ("w", [], " ")
    ]
    assert periodic_runs.collapse_runs(got.limit(0).select("doc_id", "text")).count() == 0


def test_summary_of_one_document(spark):
    words = ["x"] * 7 + ["p", "q"] * 20 + ["r"] + ["m", "n"] * 20
    (row,) = periodic_runs.run_summary(spark.createDataFrame([(5, " ".join(words))], "doc_id long, text string")).collect()
    runs = runs_by_brute_force(words)
    best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]))
    listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
    assert tuple(row) == (
        5, 3, *best, 20000, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(b"x p q r m n").hexdigest()
    )


def test_a_very_long_text_of_one_period(spark):
    words = 400_000
    text = "one two three " * (words // 3)
    (row,) = periodic_runs.collapse_runs(spark.createDataFrame([(text,)], "text string")).select("runs", "collapsed").collect()
    assert [tuple(r) for r in row.runs] == [(0, words // 3 * 3, 3)] and row.collapsed == "one two three"
