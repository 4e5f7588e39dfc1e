"""Language ID, pieces, personal data, top-k and similar texts against brute force, round trips and held-out texts.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import random
import re
from inspect import signature
from math import comb

import numpy as np
import pandas as pd
import pytest

from logsift.llm import language_id, pieces, private_data, similar_texts, top_k

DOCS = "doc_id long, text string, doc string, key string, lang string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", None) for i, t in texts], DOCS)


def jaccard(a, b, size):
    def runs(t):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
        return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()

    x, y = runs(a), runs(b)
    return len(x & y) / len(x | y) if x and y else float(a == b)


def test_similar_texts_equal_brute_force(spark):
    rng = random.Random(2)
    docs = []
    for group in range(12):
        base = [rng.choice("abcdefghijklmnopqrstuvwxyzé") * rng.randint(1, 3) for _ in range(rng.randint(1, 90))]
        for _ in range(rng.randint(1, 12)):
            words = list(base)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(["New", "x9"])
            docs.append((len(docs), rng.choice([" ", ", "]).join(words)))
    docs += [(900, None), (901, ""), (902, ""), (903, "?!"), (904, "?!"), (905, "A b"), (906, "a B")]
    ids, text = [i for i, _ in docs], dict(docs)
    alike = {i: {j for j in ids if text[i] and text[j] and (text[i] == text[j] or jaccard(text[i], text[j], 3) >= 0.8)} | {i} for i in ids}
    expected = {}
    for i in ids:
        seen, todo = set(), {i}
        while todo:
            seen |= todo
            todo = set().union(*[alike[j] for j in todo]) - seen
        links = len({text[j] for j in alike[i]} - {text[i]})
        expected[i] = (min(seen), links > 0, sum(text[j] == text[i] for j in ids) if text[i] else 1, links)
    for part, every in ((1000, True), (3, True), (1000, False), (3, False)):  # in one step, and with every group split
        got = similar_texts.similar_texts(table(spark, docs), size=3, part=part, tolerance=1e-6, every=every)
        rows = got.collect()
        assert {r.id: (r.class_id, r.linked_id is not None, r.n_copies, r.n_links) for r in rows} == {i: (*e[:3], e[3] if every else None) for i, e in expected.items()}
        assert all(r.linked_id in alike[r.id] and text[r.linked_id] != text[r.id] for r in rows if r.linked_id is not None)


def test_keeping_one_of_each_class(spark):
    long_text = " ".join(f"w{i}" for i in range(60))
    docs = table(spark, [(5, long_text), (3, long_text + " more"), (3, long_text + " more"), (None, "own"), (7, None), (8, ""), (9, "")])
    kept = similar_texts.keep_one_of_each(docs)
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "7", "8", "9", "None"] and kept.columns == docs.columns
    assert similar_texts.similar_texts(table(spark, [])).count() == 0


def test_pairs_stay_while_the_threshold_is_likely():
    limits = similar_texts.least_matches(0.8, 1e-4)
    assert limits == sorted(limits) and all(0 < m < 0.8 * n for m, n in zip(limits, similar_texts.STEPS))


def chance_to_lose(similarity, limits):
    """How often a pair falls under a limit at any step, when its values match independently."""
    kept, done = np.ones(1), 0
    for step, limit in zip(similar_texts.STEPS, limits):
        n = step - done
        kept = np.convolve(kept, [comb(n, m) * similarity**m * (1 - similarity) ** (n - m) for m in range(n + 1)])
        kept[:limit], done = 0, step
    return 1 - kept.sum()


def test_pairs_at_the_threshold_are_hardly_ever_lost():
    tolerance = signature(similar_texts.similar_texts).parameters["tolerance"].default
    assert chance_to_lose(0.8, similar_texts.least_matches(0.8, tolerance)) < 2e-5


@pytest.fixture(scope="module")
def coder():
    return pieces.PieceCoder(pieces.read_model())


def test_streaming_search_equals_a_full_lattice(coder):
    rng = random.Random(4)
    for text in ["▁the▁of▁it", "a" * 300, "▁" * 50, "漢字▁x\n\n🙂", "".join(rng.choice("thean▁ion.") for _ in range(900))]:
        best = [(0.0, [])]
        for end in range(1, len(text) + 1):
            options = []
            for start in range(max(0, end - coder.longest), end):
                found = coder.pieces.get(text[start:end]) or (coder.unknown if end == start + 1 else None)
                if found:
                    ids = [found[1]] if found[1] >= 0 else coder._spelled(text[start:end])
                    options.append((best[start][0] + found[0], -start, best[start][1] + ids))
            best.append(max(options)[::2])
        assert list(coder.search(text)) == best[-1][1]


def test_ids_give_the_text_back(spark, coder):
    texts = ["", "one", "  two  blanks ", "tab\tline\n\nend", "İß 漢字 🙂 \u0000", "x" * 5000, None]
    model = pieces.read_model()
    docs = table(spark, list(enumerate(texts)))
    back = pieces.decode(pieces.encode(docs, model), model, text_col="back").collect()
    assert {r.doc_id: r.back for r in back} == dict(enumerate(texts))
    assert [r.ids for r in back if r.text == ""] == [[]]


def test_entities_by_their_form():
    text = "Mail a.b@x.example.com, b@@c a@b; 10.0.0.1.2.3.4.5 999.1.1.1 call +1 (555) 010-9999, 4111 1111 1111 1111, 4111111111111112"
    got = [(k, text[a:b]) for k, a, b in private_data.entities(text)]
    assert got == [
        ("email", "a.b@x.example.com"), ("ip", "10.0.0.1"), ("ip", "2.3.4.5"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]


def test_a_chain_of_similar_texts_is_linked_to_one_of_them():
    # Each made-up text shares 37 of 43 runs of five words with the next one, and ever fewer with those further on.
    texts = [" ".join(f"w{n}" for n in range(3 * i, 3 * i + 44)) for i in range(40)]
    keys = [f"t{i:02}" for i in range(40)]
    rows = pd.DataFrame({"group": "g", "low": 0, "high": 0, "known": keys, "copy": keys, "text": texts, "signature": similar_texts.signatures(texts, 5)})
    links = similar_texts.verify(rows, 5, 0.8, similar_texts.least_matches(0.8, 1e-6))
    compared, direct = links[links["compared"]], links[~links["compared"].astype(bool)]
    assert len(compared) == 39 and all(jaccard(texts[int(a[1:])], texts[int(b[1:])], 5) >= 0.8 for a, b in zip(compared["a"], compared["b"]))
    assert set(direct["a"]) == set(keys[1:]) and set(direct["b"]) == {"t00"}
    rows["known"] = ["t00"] * 20 + ["t20"] * 20  # two classes that are known already need one link
    links = similar_texts.verify(rows, 5, 0.8, similar_texts.least_matches(0.8, 1e-6))
    assert links[~links["compared"].astype(bool)][["a", "b"]].values.tolist() == [["t20", "t00"]]


def test_every_link_within_a_class_is_counted():
    # Made-up near copies: each differs from all others in its last word alone.
    texts = [" ".join([*(f"w{n}" for n in range(60)), f"end{i}"]) for i in range(9)]
    keys = [f"t{i}" for i in range(9)]
    rows = pd.DataFrame({"group": "g", "low": 0, "high": 0, "part": 0, "known": keys, "copy": keys, "text": texts, "signature": similar_texts.signatures(texts, 5)})
    links = similar_texts.verify(rows, 5, 0.8, similar_texts.least_matches(0.8, 1e-9), every=True)
    assert dict(links[links["a"] == links["b"]][["a", "links"]].values.tolist()) == dict.fromkeys(keys, 8)


def test_entities_equal_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(9)
    for _ in range(3000):
        text = "".join(rng.choice("a1@@..-_ 2") for _ in range(30))
        found = private_data.entities(text)
        assert [s[1:] for s in found if s[0] == "email"] == [m.span() for m in email.finditer(text)]
        valid = [m.span() for m in address.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
        assert [s[1:] for s in found if s[0] == "ip"] == valid


def test_words_that_reveal_an_entity_are_marked(spark):
    docs = [(i, f"Day {'abcdefgh'[i % 8]}{i} Zorbian wrote to z@mail.example.com about {'klmnop'[i % 6]}{i}") for i in range(6)]
    docs += [(i, f"They wrote to the office about day w{i}") for i in range(10, 60)] + [(90, None), (91, "")]
    got = {r.doc.id: r for r in private_data.private_spans(table(spark, docs)).collect()}
    text = docs[0][1]
    assert {text[s.start : s.end] for s in got[0].terms} == {"Zorbian"}
    assert len(got) == len(docs) and not got[10].terms and not got[90].found
    clean = {r.doc_id: r.text for r in private_data.sanitise(table(spark, docs)).collect()}
    assert clean[0] == "Day a0  wrote to [EMAIL] about k0" and clean[90] is None and clean[10] == docs[6][1]


def test_revealing_words_are_marked_at_any_distance(spark):
    # Names and addresses are made up for the test.
    apart = " ".join(["they", "wrote", "to", "the", "office"] * 9)
    docs = [(i, f"Zorbian {apart} s{i} t{i} z@mail.example.com u{i}") for i in range(6)] + [(7, "Ask Zorbian, then zorbian.")]
    docs += [(i, f"They wrote to the office about day w{i}") for i in range(10, 90)]
    docs += [(i, f"Quentor can be reached at q@mail.example.com on all days, copied text {i}") for i in range(100, 104)]
    texts, spans = dict(docs), private_data.private_spans(table(spark, docs)).collect()
    marked = {r.doc.id: [texts[r.doc.id][s.start : s.end] for s in r.terms] for r in spans if r.terms}
    assert marked == {**{i: ["Zorbian"] for i in range(6)}, 7: ["Zorbian", "zorbian"]}


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 9, (400, 6))
    vectors[50:90] = vectors[7]  # a group of copies, so many scores tie
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, [1, 2])], "id long, vector array<long>")
    got = {}
    for r in top_k.nearest(rows, top_k.F.col("id") % 10 == 0, k=5, block=90, queries=20).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.id, r.score)
    scores = vectors @ vectors.T
    for q in range(0, 400, 10):
        best = sorted((-scores[q, j], j) for j in range(400) if j != q)[:5]
        assert got[q] == {n: (j, -s) for n, (s, j) in enumerate(best, 1)}
    assert set(got) == set(range(0, 400, 10))


def test_impact_index_proves_its_candidates():
    rng = np.random.default_rng(3)
    vectors = np.floor(64 * np.clip(rng.normal(0, 0.125, (8000, 64)), -1, 1))
    chosen, layers = top_k.ImpactIndex(vectors).possible(vectors[:200], 21, 2000)
    for query, found in zip(vectors, chosen):
        scores = vectors @ query
        assert set(np.flatnonzero(scores >= np.sort(scores)[-21])) <= set(found) and len(found) <= 2000
    assert (layers < len(top_k.ImpactIndex(vectors).layers)).mean() > 0.5  # most queries stop early


def test_languages_of_held_out_texts(spark):
    rng = random.Random(6)
    sounds = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ung", "ö"], "cc": ["eau", "ille", "é", "qu"]}
    text = lambda lang: " ".join("".join(rng.choice(sounds[lang]) for _ in range(rng.randint(1, 4))) for _ in range(80))
    docs = [(i, text(lang), lang) for i in range(60) for lang in sounds]
    models = language_id.train(spark.createDataFrame(docs, "id long, text string, lang string"))
    tests = [(i, text(lang), lang) for i in range(20) for lang in sounds] + [(90, None, "und"), (91, "12 !?", "und"), (92, "", "und")]
    got = language_id.identify(spark.createDataFrame(tests, "id long, text string, identified string"), models).collect()
    assert all(r.lang_pred == r.identified and r.lang_accepted == (r.id < 90) and 0 <= r.lang_score <= 1 for r in got)
    strange = spark.createDataFrame([(1, "xzvw wvvzx " * 40)], "id long, text string")
    assert not language_id.identify(strange, models).first().lang_accepted
    assert language_id.identify(strange, language_id.train(strange.withColumn("lang", top_k.F.lit(None).cast("string")))).first().lang_pred == "und"


def test_language_probabilities_add_up():
    rng = random.Random(8)
    texts = {"x": ["".join(rng.choice("abc ") for _ in range(200))], "y": ["".join(rng.choice("cde") for _ in range(200))]}
    model = language_id.LanguageModels.fit(["x", "y"], texts, 3)
    for history in ("ab", "ce", "zz"):
        codes = [chr(c) for c in range(97, 123)] + [" "]
        with_next = [model.entropy([history + c]) * (len(history) + 2) for c in codes]
        assert all(np.isfinite(b).all() for b in with_next)
    known = len(model.keys[0])
    total = (2.0 ** model.logs[0]).sum(0) + (language_id.CHARACTERS - known) * 2.0**model.unseen
    assert np.allclose(total, 1, atol=1e-4)
