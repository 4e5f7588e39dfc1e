"""The language model against brute-force counts, and as a probability distribution. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from logsift.llm import language_model as lm
from logsift.llm.texts import BATCH_BYTES, SHUFFLE_CLEANUP, short_batches, shuffles_removed
from logsift.session import shared_root


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + ["<end>"]


def test_counts_and_base_score_equal_brute_force(spark):
    rng = random.Random(1)
    docs = [(i, " ".join(rng.choice(["The", "the", "É", "é", f"w{rng.randint(0, 300)}", "a\x00b", "x\ny"]) for _ in range(rng.randint(0, 40)))) for i in range(200)]
    docs += [(500, None), (501, ""), (502, " \t\n"), (None, "the"), (7, docs[7][1])]
    table = spark.createDataFrame([(i, t, "p", 1) for i, t in docs], "doc_id long, text string, pack string, held long")
    got = lm.score(table, F.col("doc_id") % 5 == 1).collect()
    count = Counter(w for i, t in docs if i is None or i % 5 != 1 for w in words(t))
    total, kinds = sum(count.values()), len(count)
    expected = Counter()
    for i, t in docs:
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words(t))
        expected[str(i), i is not None and i % 5 == 1, len(words(t)), sum(count[w] > 0 for w in words(t)), total, round(base, 6)] += 1
    assert Counter((str(r.id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == expected
    assert sum(r.score for r in got if r.held_out) > sum(r.base_score for r in got if r.held_out)


def test_probabilities_after_a_context_add_up_to_one():
    rng = np.random.default_rng(0)
    keys, counts = np.unique(rng.integers(0, 50, 900) ** 2 // 50 * lm.CONTEXTS + rng.integers(0, 3, 900), return_counts=True)
    names, number = np.unique(keys // lm.CONTEXTS, return_inverse=True)
    seating = lm.Seating(counts, number, keys % lm.CONTEXTS, len(names))
    seating.sample(rng, 1.0, np.zeros(lm.CONTEXTS), 4, 2)
    for context in (0, 1, 2, 200):
        every = np.arange(len(names) + 1)  # the last stands for all unseen words
        assert abs(seating.predict(every, np.full(len(every), context), seating.totals()).sum() - 1) < 1e-9


def test_tables_never_outnumber_customers():
    customers = np.array([0, 1, 2, 10, 1_000_000])
    tables = lm.seat(np.random.default_rng(0), customers, np.full(5, 0.5), 0.75)
    assert (tables <= customers).all() and (tables[1:] >= 1).all() and tables[0] == 0


def test_tables_without_training_texts_or_rows(spark):
    table = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in lm.score(table, F.lit(True)).orderBy("id").collect()] == [(3, 0, 0), (1, 0, 0)]
    assert lm.score(table.limit(0), F.lit(True)).count() == 0


def test_a_session_without_a_batch_limit_gets_one(spark):
    from logsift.llm.texts import BATCH_ROWS, bound_batches

    before = spark.conf.get(BATCH_ROWS)
    try:
        for given, expected in ((0, 1000), (-1, 1000), (10_000, 1000), (7, 7)):
            spark.conf.set(BATCH_ROWS, given)
            bound_batches(spark)
            assert int(spark.conf.get(BATCH_ROWS)) == expected
    finally:
        spark.conf.set(BATCH_ROWS, before)


def test_the_whole_word_before_counts(spark):
    # Made-up pairs: the words before end alike, and only the whole word tells what follows.
    rng = random.Random(3)
    text = {i: " ".join(f"{n}ing {'left' if n % 2 else 'right'}" for n in rng.choices(range(40), k=60)) for i in range(60)}
    wrong = text[0].replace("left", "x").replace("right", "left").replace("x", "right")
    docs = spark.createDataFrame([*text.items(), (100, wrong)], "doc_id long, text string")
    got = {r.id: r for r in lm.score(docs, F.col("doc_id").isin(0, 100)).collect()}
    assert got["0"].score > got["100"].score + 60  # ten times as likely at each pair


def kept_bytes(spark):
    root = re.sub("^file:/*", "/", shared_root(spark))
    return sum(f.stat().st_size for f in Path(root).rglob("*") if f.is_file())


def test_disk_holds_the_model_and_not_every_word(spark):
    # Made-up texts of few different pairs, so that a model of them is small however long they are.
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, " ".join(f"w{n}" for n in rng.choices(range(60), k=4_000))) for i in range(200)], "doc_id long, text string")
    before = kept_bytes(spark)
    assert lm.score(docs, F.col("doc_id") % 5 == 1).count() == 200
    assert kept_bytes(spark) - before < 200 * 4_000 / 4


def test_scores_do_not_depend_on_batches(spark, monkeypatch):
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, " ".join(f"word{int(rng.paretovariate(0.4)) % 50_000}" for _ in range(5_000))) for i in range(260)], "doc_id long, text string")
    found = []
    for batches in (1, 3):
        monkeypatch.setattr(lm, "BATCHES", batches)
        found.append({r.id: r for r in lm.score(docs, F.col("doc_id") % 5 == 1).collect()})
    one, several = found
    assert len(one) == len(several) == 260
    for i, row in one.items():
        assert row[:4] == several[i][:4]
        assert math.isclose(row.score, several[i].score, rel_tol=1e-6) and math.isclose(row.base_score, several[i].base_score, rel_tol=1e-9)


def test_the_session_gets_its_shuffle_setting_back(spark):
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    with shuffles_removed(spark):
        assert spark.conf.get(SHUFFLE_CLEANUP) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == before


def test_no_row_or_batch_on_the_way_to_spark_is_long(spark, monkeypatch):
    # Made-up words that hardly recur, so that the model is large beside the texts.
    rng = random.Random(6)
    docs = spark.createDataFrame([(i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(1_500))) for i in range(100)], "doc_id long, text string")
    models = []
    monkeypatch.setattr(lm, "stored", lambda df, name, _stored=lm.stored, **options: models.append(_stored(df, name, **options)) or models[-1])
    assert lm.score(docs, F.col("doc_id") % 5 == 1).count() == 100
    sizes = [r.n for r in models[0].filter(F.col("kind") == lm.MODEL).select(F.length("words").alias("n")).collect()]
    assert sum(sizes) > 2 * lm.SHORT and max(sizes) <= lm.SHORT
    rows = [{"bucket": n, "kind": 0, "words": bytes(lm.SHORT // 4)} for n in range(10)]
    parts = list(lm.short_tables(iter(rows), "bucket int, kind int, words binary"))
    assert [len(p) for p in parts] == [4, 4, 2] and [b for p in parts for b in p["bucket"]] == list(range(10))


def test_the_session_gets_its_batch_size_back(spark):
    before = spark.conf.get(BATCH_BYTES)
    with short_batches(spark, 5_000):
        assert spark.conf.get(BATCH_BYTES) == "5000"
    assert spark.conf.get(BATCH_BYTES) == before
