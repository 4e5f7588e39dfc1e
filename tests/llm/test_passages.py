"""Line dedup, benchmark search, licence notices and shards against brute-force versions.

All texts, licence lines included, are made up for the tests.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

from logsift.llm import decontaminate, license_scan, line_dedup, sharding

DOCS = "doc_id long, text string, doc string, repeats string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts], DOCS)


def random_lines(rng, n):
    return "\n".join(" ".join(rng.choice("abcdef") for _ in range(rng.randint(0, 4))) for _ in range(n))


def repeats_by_brute_force(docs, min_words):
    """Lines inside any run of min_words words or more whose lines occur, in order, at an earlier place."""
    lines = {i: [(n, x.strip()) for n, x in enumerate(t.split("\n")) if x.strip()] for i, t in docs}
    seen, drop = {}, defaultdict(set)
    for i in sorted(lines):
        for a in range(len(lines[i])):
            for b in range(a, len(lines[i])):
                run = tuple(x for _, x in lines[i][a : b + 1])
                if sum(len(x.split()) for x in run) >= min_words:
                    if seen.setdefault(run, (i, a)) != (i, a):
                        drop[i].update(range(lines[i][a][0], lines[i][b][0] + 1))
    return {i: "\n".join(x for n, x in enumerate(t.split("\n")) if n not in drop[i]) for i, t in docs}


def test_line_dedup_equals_brute_force(spark):
    rng = random.Random(5)
    shared = [random_lines(rng, 5) for _ in range(4)]
    docs = [(i, random_lines(rng, 4) + "\n" + rng.choice(shared) + "\n" + random_lines(rng, rng.randint(0, 9))) for i in range(40)]
    docs += [(50, docs[3][1]), (51, ""), (52, "one line"), (53, "p q r s t u v\n" * 5)]
    got = line_dedup.remove_repeated_lines(table(spark, docs), min_words=7)
    assert got.columns == ["doc_id", "text", "doc", "repeats", "n_removed"]
    assert {r.doc_id: r.text for r in got.collect()} == repeats_by_brute_force(docs, 7)


def test_white_space_around_lines_adds_no_words(spark):
    passage = "\r\n".join("\t" + " ".join(f"w{i}{j}" for j in range(4)) + " \v" for i in range(10)) + "\r"
    docs = table(spark, [(1, passage), (2, passage), (3, passage.replace("\t", "").replace("\r", ""))])
    whole = {r.doc_id: r.n_removed for r in line_dedup.remove_repeated_lines(docs, min_words=41).collect()}
    assert whole == {1: 0, 2: 0, 3: 0}
    assert {r.doc_id: r.n_removed for r in line_dedup.remove_repeated_lines(docs, min_words=40).collect()} == {1: 0, 2: 10, 3: 10}


def test_line_dedup_on_null_repeated_and_no_rows(spark):
    long_line = " ".join(f"w{i}" for i in range(60))
    got = line_dedup.remove_repeated_lines(table(spark, [(1, None), (None, long_line), (2, long_line), (2, long_line), (3, "short")]))
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter([(1, None), (None, long_line), (2, ""), (2, ""), (3, "short")])
    assert line_dedup.remove_repeated_lines(table(spark, [])).count() == 0


def test_contamination_equals_brute_force(spark):
    rng = random.Random(7)
    pick = lambda n: " ".join(rng.choice(["a", "B", "the", "É", "é", "x1", "of"]) for _ in range(n))
    items = [(i, pick(rng.randint(0, 7))) for i in range(25)] + [(30, None), (None, "the of the")]
    docs = [(i, pick(rng.randint(0, 60)).replace(" ", rng.choice([" ", ", ", "\n"]))) for i in range(60)] + [(70, None), (71, " .,"), (None, "the of")]
    tokens = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = {}
    for i, text in docs:
        words, hit, found = tokens(text), set(), set()
        for item, wanted in items:
            want = tokens(wanted)
            for k in range(max(1, len(want) - 3)) if want else ():
                window = want[k : k + 4]
                for p in range(len(words) - len(window) + 1):
                    if words[p : p + len(window)] == window:
                        hit.update(range(p, p + len(window)))
                        found |= {str(item)} if item is not None else set()
        expected[i] = (len(words), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(words))
    got = decontaminate.contamination(table(spark, docs), spark.createDataFrame(items, "item_id long, text string"), size=4)
    assert {r.doc.id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got.collect()} == expected


def test_close_words_in_any_order(spark):
    docs = table(spark, [(1, "x red green blue y"), (2, "x blue p red green y"), (3, "red q q q q green blue")])
    items = decontaminate.windows(spark.createDataFrame([(9, "Red green blue")], "item long, text string"), "item", "text", 13)
    found = decontaminate.find_windows(docs, decontaminate.word_index(docs, "doc_id", "text"), items, slack=3)
    assert {(r.doc.id, r.exact) for r in found.collect()} == {(1, True), (2, False)}


def test_contamination_of_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contamination(table(spark, []), none).count() == 0
    assert [r.n_hit for r in decontaminate.contamination(table(spark, [(1, "a")]), none).collect()] == [0]
    kept = decontaminate.remove_contaminated(table(spark, [(1, "a b"), (2, None), (3, "c")]), spark.createDataFrame([(1, "A b")], "item_id long, text string"))
    assert {r.doc_id for r in kept.collect()} == {2, 3} and kept.columns == ["doc_id", "text", "doc", "repeats"]


def dice(a, b):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.lower())
    pairs = lambda t: Counter(zip(words(t), words(t)[1:]))
    x, y = pairs(a), pairs(b)
    return 2 * (x & y).total() / max(1, (x.total() + y.total()))


def test_license_scores_equal_brute_force(spark):
    rng, docs = random.Random(3), []
    for i, (_, wording) in enumerate(license_scan.TEMPLATES * 3):
        words = wording.split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = "changed"
        docs.append((i, "First line\n" + " ".join(words) + "\nlast the the the"))
    docs += [(900, None), (901, ""), (902, "Released under\nthe MIT License.\n\nEnd")]
    expected = {}
    for i, text in docs:
        parts = [("line", n, x) for n, x in enumerate((text or "").split("\n"))]
        parts += [("paragraph", n, x) for n, x in enumerate(p for p in (text or "").split("\n\n") if "\n" in p)]
        for kind, n, x in parts:
            score, name = min((-dice(x, w), name) for name, w in license_scan.TEMPLATES)
            if -score >= 0.8:
                expected[i, kind, n] = (name, round(-score, 9))
    got = license_scan.find_licenses(table(spark, docs)).collect()
    assert {(r.doc_id, r.kind, r.number): (r.license, round(r.score, 9)) for r in got} == expected
    assert (902, "paragraph", 0) in expected


def test_no_template_is_nearer_to_another_license():
    for name, wording in license_scan.TEMPLATES:
        assert max(dice(wording, w) for n, w in license_scan.TEMPLATES if n != name) < 1, (name, wording)


def test_standard_notices_get_their_own_license(spark):
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    notices = {
        "GPL-2.0": gnu.format("program", "General Public License", "2"),
        "GPL-3.0": gnu.format("program", "General Public License", "3"),
        "LGPL-2.1": gnu.format("library", "Lesser General Public License", "2.1"),
        "AGPL-3.0": gnu.format("program", "Affero General Public License", "3"),
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "CC-BY-3.0": "This work is licensed under a Creative Commons Attribution 3.0 Unported License.",
        "BSD": license_scan.BSD_OPENING,
        "BSD-2-Clause": f"{license_scan.BSD_OPENING} {license_scan.BSD_CONDITIONS}",
        "BSD-3-Clause": f"{license_scan.BSD_OPENING} {license_scan.BSD_CONDITIONS} {license_scan.BSD_NAMES}",
    }
    got = license_scan.find_licenses(table(spark, enumerate(notices.values()))).collect()
    assert {r.doc_id: r.license for r in got} == dict(enumerate(notices))


def test_notices_inside_longer_passages(spark):
    grant = license_scan.MIT_GRANT.split()
    comment = "/*\n * Copyright A. Person\n *\n" + "\n".join(" * " + " ".join(grant[i : i + 9]) for i in range(0, len(grant), 9)) + ", subject to the following conditions:\n *\n * More words here.\n */\nint main"
    bsd = f"{license_scan.BSD_OPENING}\n\n{license_scan.BSD_CONDITIONS}\n\n{{}}{license_scan.BSD_DISCLAIMER} and any express or implied warranties are disclaimed. " + "More follows. " * 40
    docs = [
        "A short tool. Released under the MIT License. Have fun with it.",
        comment,
        "See below. Released under the MIT License. Licensed under CC BY-SA 4.0. The end of it.",
        bsd.format(""),
        bsd.format(license_scan.BSD_NAMES + "\n\n"),
        "The licence of this text is not known. " * 9,
        "MIT License", "", None,
    ]
    got = license_scan.find_embedded_licenses(table(spark, enumerate(docs))).collect()
    expected = [(0, 3, "MIT"), (1, 3, "MIT"), (2, 2, "MIT"), (2, 7, "CC-BY-SA-4.0"), (3, 0, "BSD-2-Clause"), (4, 0, "BSD-3-Clause")]
    assert sorted((r.doc_id, r.number, r.license) for r in got) == expected
    assert all(r.score == 1 for r in got)


def test_new_shard_takes_rows_only_for_itself(spark):
    rows = spark.range(4000).withColumn("a", sharding.shard_of(sharding.F.col("id"), [1, 2, 1]))
    rows = rows.withColumn("b", sharding.shard_of(sharding.F.col("id"), [1, 2, 1, 1])).collect()
    assert all(r.a == r.b or r.b == 3 for r in rows)
    share = Counter(r.a for r in rows)
    assert abs(share[1] / 4000 - 0.5) < 0.05 and abs(share[0] / 4000 - 0.25) < 0.05


def test_document_shards_fill_slots_without_gaps(spark, scratch):
    texts = [(i, random.Random(i).choice(["é", "same", None, "x" * 999])) for i in range(500)] + [(None, "n"), (7, "again"), (7, "again")]
    table(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    rows = sharding.document_shards(spark, scratch).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(rows) == len(texts)
    size = lambda t: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode()))
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == Counter((i, *size(t)) for i, t in texts)
    cells = sharding.number_within(spark.range(1000).selectExpr("id % 3 g", "id"), "g", ["id"], "slot", rows_per_cell=50)
    assert Counter((r.g, r.slot) for r in cells.collect()) == Counter((g, s) for g in range(3) for s in range(334 if g == 0 else 333))
