"""The text queries over whole tables, against plain statements of what they return."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logsift.llm import decontaminate, language_id, language_model, private_data, similar_texts, top_k

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return WORD.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def odd(data_root):
    """The small copy of the tables with NULLs and repeated rows."""
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}


def by_document(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_benchmark_contamination(spark, odd, texts):
    windows = defaultdict(set)
    for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect():
        item = words(r.text)
        for i in range(max(1, len(item) - 12) if item else 0):
            windows[tuple(item[i : i + 13])].add(r.item_id)
    sizes = {len(w) for w in windows}
    got = by_document(decontaminate.benchmark_contamination(spark, odd))
    assert set(got) == set(texts)
    for doc, text in texts.items():
        own, hit, items = words(text), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                held = windows.get(tuple(own[i : i + size]))
                if held:
                    hit.update(range(i, i + size))
                    items |= held
        expected = (doc, len(own), len(hit), len(items), sha(",".join(sorted(map(str, items)))), len(hit) > 0 and 20 * len(hit) >= len(own))
        assert tuple(got[doc])[:6] == expected


def test_document_scores(spark, odd, texts):
    tokens = {doc: [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), None] for doc, text in texts.items()}
    held = {doc: zlib.crc32(str(doc).encode()) % 5 == 1 for doc in texts}
    counts = Counter(t for doc, own in tokens.items() if not held[doc] for t in own)
    total = sum(counts.values())
    got = by_document(language_model.document_scores(spark, odd))
    assert set(got) == set(texts)
    for doc, own in tokens.items():
        r = got[doc]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[doc], len(own), sum(t in counts for t in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own), rel_tol=1e-6)
        assert r.score < 0
    unseen = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_ids_of_any_text_come_back_with_their_scores(spark):
    ids = ["None", "two\nlines", "", None, '"quoted"', "é"]
    docs = spark.createDataFrame([(i, "one two three") for i in ids], "doc_id string, text string")
    got = language_model.score(docs, F.lit(False)).collect()
    assert Counter(r.id for r in got) == Counter(ids)


def test_private_data(spark, odd, texts):
    def spans(text):
        for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
            yield "email", m
        for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
            if all(int(p) < 256 for p in m[0].split(".")):
                yield "ip", m
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = [int(c) for c in m[0] if c.isdigit()][::-1]
            if 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0:
                yield "card", m
        for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
            if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                yield "phone", m

    got = by_document(private_data.private_data(spark, odd))
    assert set(got) == set(texts)
    for doc, text in texts.items():
        found = [(kind, f"{kind}:{m.start()}:{m.end()}") for kind, m in spans(text or "")]
        count, base = Counter(kind for kind, _ in found), ",".join(span for _, span in found)
        assert tuple(got[doc])[:6] == (doc, count["email"], count["ip"], count["card"], count["phone"], sha(base))
        assert got[doc].spans.startswith(base)


def test_nearest_embeddings(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding").collect()
    rows = [r for r in rows if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)]
    ids, vectors = np.array([r.vec_id for r in rows]), np.floor(64 * np.array([r.embedding for r in rows], float)).astype(int)
    expected = set()
    for i in np.flatnonzero(ids % 20 == 0):
        scores = vectors @ vectors[i]
        best = sorted((-scores[j], ids[j]) for j in range(len(ids)) if ids[j] != ids[i])[:20]
        expected |= {(ids[i], n, v, -s) for n, (s, v) in enumerate(best, 1)}
    assert {tuple(r) for r in top_k.nearest_embeddings(spark, odd).collect()} == expected


def test_document_classes(spark, odd, texts):
    runs, holders = {}, defaultdict(list)
    for doc, text in texts.items():
        own = words(text)
        runs[doc] = {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4) if own else 0)}
        for run in runs[doc]:
            holders[run].append(doc)
    root = {doc: doc for doc in texts}

    def find(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc

    def unite(a, b):
        low, high = sorted((find(a), find(b)))
        root[high] = low

    same = {}
    for doc, text in texts.items():
        if text:
            unite(doc, same.setdefault(text, doc))
        for other, common in Counter(d for run in runs[doc] for d in holders[run]).items():
            if common >= 0.8 * (len(runs[doc]) + len(runs[other]) - common) - 1e-9:
                unite(doc, other)
    got = by_document(similar_texts.document_classes(spark, odd))
    assert {doc: r.class_id for doc, r in got.items()} == {doc: find(doc) for doc in texts}


def test_document_languages(spark, odd, texts):
    labels = {r.doc_id: r.lang for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "lang").collect()}
    got = by_document(language_id.document_languages(spark, odd))
    assert set(got) == set(texts)
    assert all(r.held_out == (zlib.crc32(str(doc).encode()) % 4 == 2) and 0 <= r.score <= 1 for doc, r in got.items())
    assert all((r.lang_pred == "und") == (not any(map(str.isalpha, texts[doc] or ""))) for doc, r in got.items())
    judged = [r.lang_pred == labels[doc] for doc, r in got.items() if r.held_out and labels[doc] and r.lang_pred != "und"]
    assert sum(judged) >= 0.95 * len(judged) > 0


def test_pipeline_drops_copies_and_benchmark_texts_only(spark, sf0001, scratch):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    benchmark = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    benchmark.write.parquet(f"{scratch}/benchmark.parquet")
    # A copy of each tenth document, and two benchmark items that stand as documents.
    copies = docs.filter("doc_id % 10 = 0").withColumn("doc_id", F.col("doc_id") + 1_000_000)
    leaked = benchmark.filter(F.length("text") > 200).orderBy("item_id").limit(2)
    leaked = leaked.select((F.col("item_id") + 2_000_000).alias("doc_id"), "text", F.lit("en").alias("lang"), F.lit("x").alias("source"), F.length("text").cast("long").alias("n_chars"))
    docs.unionByName(copies).unionByName(leaked).write.parquet(f"{scratch}/documents.parquet")

    kept = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, kept, scratch), "stage")
        assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert max(ids) < 1_000_000 and len(ids) > 0.6 * docs.count()
    if os.environ.get("TOKENIZER_DIR"):
        result = corpus_pipeline.run(spark, scratch)
        assert {r.doc_id for r in result.filter(F.size("ids") > 0).collect()} == ids
