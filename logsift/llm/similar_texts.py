"""Join all texts whose sets of word n-grams have a Jaccard similarity above a threshold.

Each text gets a MinHash signature, and texts that share a band of it are
candidates.  Signatures of a pair are compared a few values at a time; after
each step the pair is dropped when, given the matches so far, the posterior
probability that its similarity reaches the threshold is below a tolerance.
Pairs that stay are verified exactly on their n-grams.

Equal texts are compared once.  The others are first gathered into loose
groups around leading texts, so that every text is shipped with its group
instead of once per band.  A group too large for one task is split into parts,
and every two parts meet in a task of their own, so each pair of a group is
compared once and every link is counted.

Where only the classes are wanted, two texts that are known to be in one class
are not compared again, so a group of n near copies costs n comparisons, not n
squared.  A large group is then compared part by part; the classes of the parts
meet through one text each, and last all texts outside the group's largest class
meet everything that is still apart from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.components import connected_components
from logsift.llm.hashing import BASE, hashed_words, mixed
from logsift.llm.texts import bound_batches, free_name, stored
from logsift.sources.lines import read_table

#: Values of a signature, and how many of them form a band.
VALUES, BAND = 96, 4
#: After how many values a pair is judged.
STEPS = (16, 32, 64, 96)
MULTIPLIERS = np.random.default_rng(11).integers(1, 2**63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes of words as they count (A-Z lower-cased), 0 for all between words.
LETTERS = np.array([b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 0 for b in range(256)], np.uint8)


def shingles(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words of all texts, and how many each text has.

    A text of fewer words, but not none, is one run.
    """
    word, _, words = hashed_words([t.encode("utf-8", "surrogatepass") for t in texts], LETTERS)
    until = np.cumsum(words)
    left = np.repeat(until, words) - np.arange(len(word))
    runs = np.zeros(len(word), np.uint64)
    for k in range(min(size, len(word))):
        runs[: len(word) - k] = runs[: len(word) - k] + np.where(left[: len(word) - k] > k, word[k:] * BASE ** np.uint64(k + 1), 0).astype(np.uint64)
    starts = (left >= size) | (left == np.repeat(words, words))
    return mixed(runs[starts]), np.where(words > 0, np.maximum(words - size + 1, 1), 0)


def signatures(texts: list[str], size: int) -> list[bytes | None]:
    """MinHash signature of each text; None for a text without words."""
    runs, counts = shingles(texts, size)
    out: list[bytes | None] = [None] * len(texts)
    full = np.flatnonzero(counts)
    if len(full):
        starts = (np.cumsum(counts) - counts)[full]
        least = np.stack([np.minimum.reduceat((runs * m) >> np.uint64(32), starts) for m in MULTIPLIERS], 1).astype("<u4")
        for i, values in zip(full, least):
            out[i] = values.tobytes()
    return out


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """For each step, the fewest matching values with which a pair stays.

    With a uniform prior, the posterior probability that the similarity is at
    least t after m matches in n values is that of at most m successes in
    n + 1 trials of chance t.
    """
    limits = []
    for n in STEPS:
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        limits.append(m)
    return limits


def join(label: np.ndarray, members: np.ndarray) -> None:
    """Give all texts labelled like any of ``members`` one label, the smallest."""
    merged = np.unique(label[members])
    if len(merged) > 1:
        label[np.isin(label, merged)] = merged[0]


def gather(rows: pd.DataFrame, near: float, far: float) -> pd.DataFrame:
    """Link the texts of each band to leading texts.

    The first text left leads: texts that are ``far`` similar or more are
    linked to it, and those ``near`` similar lead no more.  Two texts closer
    than the gap between the two therefore always share a leader.  Each text
    is returned with one text of its linked set.
    """
    links = []
    for _, band in rows.sort_values(["band", "copy"]).groupby("band", sort=False):
        keys, values = band["copy"].to_numpy(), np.frombuffer(b"".join(band["signature"]), "<u4").reshape(-1, VALUES)
        left, label = np.arange(len(keys)), np.arange(len(keys))
        while len(left):
            lead = left[0]
            alike = (values == values[lead]).mean(1)
            join(label, np.flatnonzero(alike >= far))
            left = left[(alike[left] < near) & (left != lead)]
        links.append(pd.DataFrame({"a": keys, "b": keys[label]}))
        if band["parts"].iloc[0] > 1:  # the band continues in other parts
            links.append(pd.DataFrame({"a": keys[np.unique(label)], "b": band["anchor"].iloc[0]}))
    links = pd.concat(links)
    return links[links["a"] != links["b"]].drop_duplicates()


def verify(rows: pd.DataFrame, size: int, threshold: float, limits: list[int], every: bool = False) -> pd.DataFrame:
    """Compare the texts that meet: ``every`` pair, or those not in one class yet.

    Returns one ``compared`` link for every two classes that join.  These may
    form long chains, so each class that joined others is also linked straight
    to the first of them, which lets groups be found in few steps.  With
    ``every``, each text with links also comes with their number, as a link to
    itself; two different parts then meet each other only, not themselves.
    """
    links = [pd.DataFrame({"a": pd.Series(dtype=str), "b": pd.Series(dtype=str), "compared": pd.Series(dtype=bool), "links": pd.Series(dtype=np.int64)})]
    for (_, low, high), group in rows.groupby(["group", "low", "high"], sort=False):
        label = pd.factorize(group["known"])[0]
        if not label.any():
            continue
        keys, count, found = group["copy"].to_numpy(), len(group), np.zeros(len(group), np.int64)
        part = group["part"].to_numpy() if every and low != high else None
        first = np.unique(label, return_index=True)[1]
        values = np.frombuffer(b"".join(group["signature"]), "<u4").reshape(-1, VALUES)
        runs, sizes = shingles(list(group["text"]), size)
        ids = [np.unique(x) for x in np.split(np.unique(runs, return_inverse=True)[1], np.cumsum(sizes)[:-1])]
        sizes = np.array([len(x) for x in ids])
        flat, starts = np.concatenate(ids), np.cumsum(sizes) - sizes
        mark = np.zeros(len(runs), bool)
        for i in range(count):
            if part is not None:
                others = i + 1 + np.flatnonzero(part[i + 1 :] != part[i])
            else:
                others = np.arange(i + 1, count) if every else i + 1 + np.flatnonzero(label[i + 1 :] != label[i])
            matches, done = np.zeros(len(others), np.int64), 0
            for step, limit in zip(STEPS, limits):
                matches += (values[others, done:step] == values[i, done:step]).sum(1)
                others, matches, done = others[matches >= limit], matches[matches >= limit], step
            if not len(others):
                continue
            mark[ids[i]] = True
            if 2 * len(others) > count - others[0]:  # most of the texts from here on: no need to pick them out
                common = np.add.reduceat(mark[flat[starts[others[0]] :]], starts[others[0] :] - starts[others[0]], dtype=np.int64)[others - others[0]]
            else:
                common = np.add.reduceat(mark[np.concatenate([ids[j] for j in others])], np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
            mark[ids[i]] = False
            linked = others[common >= threshold * (sizes[i] + sizes[others] - common) - 1e-9]
            found[i] += len(linked)
            found[linked] += 1
            joining = linked[label[linked] != label[i]]
            if len(joining):
                links.append(pd.DataFrame({"a": keys[i], "b": keys[joining[np.unique(label[joining], return_index=True)[1]]], "compared": True, "links": 0}))
                join(label, np.r_[i, joining])
        hub = first[label[first]]
        links.append(pd.DataFrame({"a": keys[first], "b": keys[hub], "compared": False, "links": 0})[hub != first])
        if every:
            links.append(pd.DataFrame({"a": keys, "b": keys, "compared": False, "links": found})[found > 0])
    return pd.concat(links)


def fewer_links(links: DataFrame) -> DataFrame:
    """Links ``a, b`` that hold the same groups together: each text to its smallest neighbour, and its others to that one.

    A text has one link per band at most, however large its group is.
    """
    near = links.groupBy("a").agg(F.min("b").alias("hub"), F.collect_set("b").alias("others"))
    spread = near.select(F.explode(F.array_union("others", F.array("a"))).alias("a"), F.col("hub").alias("b"))
    return spread.filter("a <> b").distinct()


def parts_of(count: Column, part: int) -> Column:
    return F.ceil(count / part).cast("int")


def similar_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    size: int = 5, threshold: float = 0.8, tolerance: float = 1e-9, part: int = 3_000, every: bool = True,
) -> DataFrame:
    """``id, copy, class_id, linked_id, n_links, n_copies`` of every document.

    Texts are alike when their sets of ``size``-word runs (words of digits,
    letters and non-ASCII characters, A-Z lower-cased) have a similarity of
    ``threshold`` or more.  ``class_id`` is the smallest id that a chain of
    such links, or equal text, leads to; ``linked_id`` is a document with a
    different text that was compared with this one and is alike (NULL where
    there is none).  ``n_links`` counts all different texts alike to this one;
    without ``every`` link it is NULL, and large classes are found much faster.
    ``n_copies`` counts the documents with this very text.  NULL and empty
    texts are alike to nothing and have no ``copy``; texts without words are
    only alike to equal ones.  At most about twice ``part`` texts of a group
    are compared in one step.
    """

    @F.pandas_udf("binary")
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out, chunk, length = [], [], 0
            for text in texts:
                chunk.append(text or "")
                length += len(chunk[-1])
                if length > 1_000_000:  # bounds the arrays, not the texts
                    out, chunk, length = out + signatures(chunk, size), [], 0
            yield pd.Series(out + (signatures(chunk, size) if chunk else []), dtype=object)

    bound_batches(docs.sparkSession)
    text = F.col(text_col)
    own = F.when(F.length(text) > 0, F.md5(text))
    listed = stored(docs.select(F.col(id_col).alias("id"), own.alias("copy"), signed(text).alias("signature")), "signatures")
    copies = stored(listed.filter("copy is not null").groupBy("copy").agg(F.first("signature").alias("signature"), F.min("id").alias("least"), F.count("*").alias("n_copies")), "copies")

    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("signature", i * 4 * BAND + 1, 4 * BAND)) for i in range(VALUES // BAND)])
    banded = copies.filter("signature is not null").select("copy", F.explode(bands).alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n"), F.min("copy").alias("anchor")).filter("n > 1")
    shared = shared.select(F.struct("band").alias("same"), "anchor", F.ceil(F.col("n") / part).cast("int").alias("parts"))
    members = banded.join(shared, F.struct("band") == F.col("same")).drop("same").join(copies.select("copy", "signature"), "copy")
    members = stored(members, "bands")
    cells = max(1, members.count() // 20_000)
    near, far = threshold - 0.1, max(0.0, 2 * threshold - 1.3)
    piece = F.pmod(F.xxhash64("copy"), F.col("parts"))
    cell = F.when(F.col("parts") > 1, F.xxhash64("band", piece)).otherwise(F.pmod("band", F.lit(cells)))
    loose = members.groupBy(cell.alias("cell")).applyInPandas(lambda rows: gather(rows, near, far), "a string, b string")
    groups = stored(connected_components(fewer_links(loose)).select(F.col("node").alias("copy"), F.col("component").alias("group")), "groups")
    limits = least_matches(threshold, tolerance)

    def compared(placed: DataFrame) -> DataFrame:
        """Links between the texts that meet: those with equal ``group, low, high`` whose ``known`` class differs."""
        placed = stored(placed, "meetings")
        cells = max(1, placed.count() // min(part, 1_000))
        wanted = placed.select("copy").distinct().join(copies.select("copy", "signature", "least"), "copy").select(F.struct(F.col("least").alias("id"), "copy").alias("key"), "signature")
        texts = docs.select(F.struct(F.col(id_col).alias("id"), own.alias("copy")).alias("key"), text.alias("text"))
        bodies = texts.join(wanted, "key").dropDuplicates(["key"]).select("key.copy", "text", "signature")
        cell = F.when(F.col("parts") > 1, F.xxhash64("group", "low", "high")).otherwise(F.pmod(F.xxhash64("group"), F.lit(cells)))
        return stored(placed.join(bodies, "copy").groupBy(cell.alias("cell")).applyInPandas(lambda rows: verify(rows, size, threshold, limits, every), "a string, b string, compared boolean, links long"), "verified")

    def in_parts(texts_: DataFrame) -> DataFrame:
        """Texts of a group that meet those in the same part of it alone, or for ``every`` link those of each part."""
        sizes = texts_.groupBy("group").agg(parts_of(F.count("*"), part).alias("parts")).select(F.struct("group").alias("same"), "parts")
        split = texts_.join(sizes, F.struct("group") == F.col("same")).withColumn("low", F.pmod(F.xxhash64("copy"), F.col("parts")).cast("int"))
        if not every:
            return split.select("copy", "group", F.col("copy").alias("known"), "low", F.col("low").alias("high"), "parts")
        meeting = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least("low", other).alias("low"), F.greatest("low", other).alias("high")))
        return split.select("copy", "group", F.col("copy").alias("known"), F.col("low").alias("part"), "parts", F.inline(meeting))

    def classed(texts_: DataFrame, links: DataFrame) -> DataFrame:
        """``copy, group, known``: the class of each text so far."""
        found = connected_components(links.filter("NOT compared")).withColumnRenamed("node", "copy")
        return stored(texts_.select("copy", "group").join(found, "copy", "left").select("copy", "group", F.coalesce("component", "copy").alias("known")), "known")

    links = compared(in_parts(groups))
    large = None
    if not every:
        large = groups.groupBy("group").count().filter(F.col("count") > part).select(F.struct("group").alias("same"))
        large = stored(groups.join(large, F.struct("group") == F.col("same"), "left_semi"), "large-groups")
    if large is not None and not large.isEmpty():
        # A class is named after one of its texts, which stands for it here.
        known = classed(large, links)
        links = links.union(compared(in_parts(known.select(F.col("known").alias("copy"), "group").distinct())))
        known = classed(large, links)
        classes = known.groupBy("group", "known").agg(F.count("*").alias("n"))
        totals = classes.groupBy("group").agg(F.max(F.struct("n", "known")).alias("most"), F.sum("n").alias("n")).filter("n > most.n")
        totals = totals.select(F.struct("group").alias("same"), "most.known", parts_of(F.col("n") - F.col("most.n"), part).alias("rest"), parts_of(F.col("most.n"), part).alias("bulk"))
        apart = known.join(totals.withColumnRenamed("known", "largest"), F.struct("group") == F.col("same"))
        in_bulk, spot = F.col("known") == F.col("largest"), F.xxhash64("copy")
        apart = apart.withColumn("at", F.when(in_bulk, F.col("rest") + F.pmod(spot, F.col("bulk"))).otherwise(F.pmod(spot, F.col("rest"))).cast("int"))
        # The parts of the rest meet each other, themselves and all parts of the largest class.
        partners = F.sequence(F.lit(0), F.when(in_bulk, F.col("rest")).otherwise(F.col("rest") + F.col("bulk")) - 1)
        meeting = F.transform(partners, lambda other: F.struct(F.least("at", other).alias("low"), F.greatest("at", other).alias("high")))
        links = links.union(compared(apart.select("copy", "group", "known", F.inline(meeting), (F.col("rest") + F.col("bulk")).alias("parts"))))

    classes = connected_components(links.filter("NOT compared")).withColumnRenamed("node", "copy")
    pairs = links.filter("compared").select("a", "b")
    both = pairs.union(pairs.select("b", "a")).join(copies.select(F.col("copy").alias("b"), "least"), "b")
    linked = both.groupBy(F.col("a").alias("copy")).agg(F.min("least").alias("linked_id"))
    counted = links.filter("a = b").groupBy(F.col("a").alias("copy")).agg(F.sum("links").alias("n_links"))
    known = copies.select("copy", "least", "n_copies").join(classes, "copy", "left").join(linked, "copy", "left").join(counted, "copy", "left")
    known = stored(known.withColumn("component", F.coalesce("component", "copy")), "classes")
    first = known.groupBy("component").agg(F.min("least").alias("class_id")).select(F.struct("component").alias("same"), "class_id")
    known = known.join(first, F.struct("component") == F.col("same")).select(F.struct("copy").alias("same"), "class_id", "linked_id", "n_links", "n_copies")
    joined = listed.select("id", "copy").join(known, F.struct("copy") == F.col("same"), "left")
    n_links = F.coalesce("n_links", F.lit(0)) if every else F.lit(None).cast("long")
    return joined.select("id", "copy", F.coalesce("class_id", "id").alias("class_id"), "linked_id", n_links.alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the document of smallest id from each class of similar texts."""
    key = free_name(docs, "key")
    found = similar_texts(docs, id_col, text_col, part=1_000, every=False)
    firsts = found.filter(F.col("copy").isNotNull() & F.col("id").eqNullSafe(F.col("class_id"))).select(F.struct("id", "copy").alias(key)).distinct()
    text = F.col(text_col)
    marked = docs.withColumn(key, F.struct(F.col(id_col).alias("id"), F.md5(text).alias("copy")))
    alike = marked.filter(F.length(text) > 0).join(firsts, key, "left_semi").dropDuplicates([key])
    return alike.unionByName(marked.filter(text.isNull() | (F.length(text) == 0))).select(docs.columns)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents with a similarity of 0.8 or more over five-word runs.

    Columns: ``doc_id``, ``class_id``, ``linked_id`` (a document with another
    text of that similarity), ``n_links`` (how many such texts there are) and
    ``n_copies``.
    """
    found = similar_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(F.col("id").alias("doc_id"), "class_id", "linked_id", "n_links", "n_copies")
