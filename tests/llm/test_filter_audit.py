"""Filter interactions against filters applied one after the other.  All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from logsift.llm import filter_audit

DOCS, LABELS = "doc_id long, text string, lang string, words string", "doc_id long, quality int, toxic int"


def failed_by(docs):
    """Letters of the filters that each document fails."""
    ids = {}
    for i, text, *_ in docs:
        if i is not None:
            ids[text or ""] = min(i, ids.get(text or "", i))
    for i, text, lang, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield i, lang or "", {
            *("A" * (len(words) < 100)), *("B" * (100 * len(set(words)) < 80 * len(words))), *("C" * (100 * len(re.findall("[A-Z]", text)) > 10 * len(text))),
            *("D" * bool(re.search(r"[#$%&*|]", text))), *("E" * (i is not None and ids[text] < i)),
        }


def audit_by_brute_force(docs, labels):
    good, toxic = ({i for i, *x in labels if i is not None and x[k] == 1} for k in (0, 1))
    docs, rows, total = list(failed_by(docs)), [], Counter()
    for part in {p for _, p, _ in docs}:
        mine = [(i, f) for i, p, f in docs if p == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, letter in enumerate(order, 1):
                gone = [i for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                total[part, letter] += len(gone)
                rows.append([
                    part, "".join(order), step, len(left), len(gone), sum(letter in f for _, f in mine) - len(gone), sum(f == {letter} for _, f in mine),
                    sum(i in good for i in gone), sum(i in toxic for i in gone),
                ])
    return sorted((*r, total[r[0], r[1][r[2] - 1]]) for r in rows)


def test_audit_equals_brute_force(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choice([f"w{rng.randint(0, 400)}", "Up", "UP", "the", "#"][: rng.choice([1, 2, 4, 5])]) for _ in range(rng.choice([3, 99, 100, 160]))) for _ in range(60)]
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", None]), "x") for i in range(200)]
    docs += [(300, None, "en", "x"), (301, "", "", "x"), (302, " ", "fr", "x"), (None, texts[0], "en", "x"), (None, texts[0], "en", "x"), (0, docs[0][1], docs[0][2], "x")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 302, 2)] + [(2, 1, 1), (None, 1, 1)]
    got = filter_audit.audit_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert sorted(tuple(r) for r in got.collect()) == audit_by_brute_force(docs, labels)


def test_no_documents(spark):
    assert filter_audit.audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0


def test_other_filters(spark):
    docs = [(1, "a b", "en", ""), (2, "a b", "en", ""), (3, "a", "en", ""), (4, "a !", "en", "")]
    conditions = {"L": lambda text, words: text.contains("!")}
    got = filter_audit.audit_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame([], LABELS), conditions, "R")
    assert {(r.filter_order, r.step, r.kept, r.removed, r.shapley) for r in got.collect()} == {("LR", 1, 3, 1, 2), ("LR", 2, 2, 1, 2), ("RL", 1, 3, 1, 2), ("RL", 2, 2, 1, 2)}
