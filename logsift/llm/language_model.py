"""A hierarchical Pitman-Yor language model that scores every document.

Words are customers of a restaurant per context, where the context is the
whole word before; the tables of all these restaurants are customers of one
parent restaurant, and its tables draw from all words evenly.  Seating is
sampled by Gibbs sweeps, and the predictive probabilities of several samples
are averaged.

Frequent words are few, so their counts after each other fit one table that
every task can hold.  All other words are spread over buckets by hash.  A
bucket counts its words after every word before, and the frequent words that
follow them.  Their counts and seating are stored as the model.

Texts are then scored in batches, and the shuffle files of a batch go before
the next one starts, so that disk use stays near the size of the model.  Where
two rare words meet, the bucket of the second knows its seating and that of the
first the size of the restaurant; both are put together for each text.
"""

from __future__ import annotations

import io
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.hashing import hashed_words
from logsift.llm.texts import UPPER, bound_batches, short_batches, shuffles_removed, stored
from logsift.sources.lines import read_table

#: So many frequent words at most; their pairs fit one table.
CONTEXTS = 1_500
#: Stands for every other word among numbers of frequent ones.
RARE = 65_535
#: Bytes of words as they count (A-Z lower-cased), 0 for white space.
LETTERS = np.array([0 if b == 32 or 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b or 1 for b in range(256)], np.uint8)
#: Ends every text; this byte is in no UTF-8 text.
END = b"\xff"
#: Discount and concentration of the context restaurants and of their parent.
CHILD, PARENT = (0.75, 5.0), (0.6, 5.0)
#: Large tables are scored in so many batches.
BATCHES = 8
#: About so many bytes go from a task to Spark at once, and no row of the model has more.
SHORT = 1_000_000
#: What a row of a bucket tells: where its words stand, what follows them, their tables in other buckets, the model, or documents on their way.
PLACES, FOLLOWERS, TABLES, MODEL, DOCUMENTS = range(5)
PAIRS = "bucket int, kind int, words binary, lengths binary, contexts binary, others binary"
PACK = f"{PAIRS}, pack string, places binary, links binary, ids binary, tokens binary, held binary, sums binary"
SUMS = "pack string, sums binary, seconds binary, firsts binary, ids binary, tokens binary, held binary"


@dataclass
class Seating:
    """Customers and tables of frequent words after frequent words, for several samples."""

    counts: np.ndarray
    word: np.ndarray
    context: np.ndarray
    words: int
    tables: list[np.ndarray] = field(default_factory=list)
    upward: list[np.ndarray] = field(default_factory=list)
    parents: list[np.ndarray] = field(default_factory=list)

    def sample(self, rng: np.random.Generator, scale: float, other: np.ndarray, sweeps: int, keep: int, rest: np.ndarray | None = None) -> None:
        """Gibbs sweeps: seat everyone given the parent's last probabilities, then the parent's customers.

        These words stand for ``scale`` times as many; ``other`` holds the
        tables per context of all further words.  ``rest`` has the totals of
        the buckets for each sample that is kept.
        """
        rest = np.zeros((keep + 1, 2 * CONTEXTS + 2)) if rest is None else rest
        tables, top = np.ones(len(self.counts)), np.zeros(self.words)
        for sweep in range(sweeps):
            row = rest[max(0, sweep - sweeps + keep)]
            above = row[CONTEXTS : CONTEXTS + self.words]
            upward = np.bincount(self.word, tables, self.words) + above
            top = np.minimum(top, upward) if sweep else np.minimum(upward, 1)
            used = np.bincount(self.context, tables, CONTEXTS) * scale + other + row[:CONTEXTS]
            base = (PARENT[1] + PARENT[0] * (top.sum() * scale + row[-1])) / (self.words * scale + rest[-1, -1] + 1)
            likely = (upward - PARENT[0] * top + base) / (PARENT[1] + tables.sum() * scale + other.sum() + row[-2])
            tables = seat(rng, self.counts, (CHILD[1] + CHILD[0] * used[self.context]) * likely[self.word], CHILD[0])
            upward = np.bincount(self.word, tables, self.words) + above
            top = seat(rng, upward, np.full(self.words, base), PARENT[0])
            if sweep >= sweeps - keep:
                self.tables.append(tables.astype("<u4"))
                self.upward.append(upward)
                self.parents.append(top)

    def totals(self) -> np.ndarray:
        """Per sample: tables of each context, all tables, the parent's tables; last row: customers of each context, all, words."""
        rows = [np.r_[np.bincount(self.context, t, CONTEXTS), t.sum(), p.sum()] for t, p in zip(self.tables, self.parents)]
        return np.stack([*rows, np.r_[np.bincount(self.context, self.counts, CONTEXTS), self.counts.sum(), self.words]])

    def shares(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Of the last sample: tables after each word, its tables, the parent's tables of it; and the number of words."""
        upward, parents = np.zeros((2, CONTEXTS))
        upward[: self.words], parents[: self.words] = self.upward[-1], self.parents[-1]
        return np.bincount(self.context, self.tables[-1], CONTEXTS), upward, parents, self.words

    def predict(self, word: np.ndarray, context: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Averaged probability of each ``word`` (``words`` or more: never seen) after each ``context``."""
        at, there = looked_up(self.word.astype(np.int32) * CONTEXTS + self.context, (word * CONTEXTS + context).astype(np.int32))
        total = np.zeros(len(word))
        for tables, likely, row in zip(self.tables, parent(self.upward, self.parents, totals), totals):
            own = remaining(self.counts, tables, at, there)
            total += after(own, row[context], totals[-1, context], likely[np.minimum(word, self.words)])
        return total / len(self.tables)


@dataclass
class Bucket:
    """Some rare words after all words, and frequent words after them: counts, and tables for several samples."""

    names: np.ndarray
    others: np.ndarray
    pairs: list[np.ndarray]
    counts: list[np.ndarray]
    tables: list[list[np.ndarray]] = field(default_factory=lambda: [[], []])
    parents: list[np.ndarray] = field(default_factory=list)

    @property
    def words(self) -> int:
        return len(self.names)

    @property
    def width(self) -> int:
        return CONTEXTS + len(self.others) + 1  # the last stands for rare words never seen before one here

    def customers(self) -> np.ndarray:
        """How often each word occurs in training."""
        return np.bincount(self.pairs[0] // self.width, self.counts[0], self.words)

    def upward(self) -> list[np.ndarray]:
        """Per sample, the tables of each word, which are its customers in the parent."""
        return [np.bincount(self.pairs[0] // self.width, t, self.words) for t in self.tables[0]]

    def sample(self, rng: np.random.Generator, scale: float, hot: tuple, sweeps: int, keep: int) -> None:
        """Gibbs sweeps over the words here, which stand for ``scale`` times as many, beside the shares of the frequent ones, ``hot``."""
        (word, context), (own, following) = (np.divmod(p, self.width) for p in self.pairs)
        # Two rare words are seated where the second is.
        loose = self.customers() - np.bincount(own, self.counts[1], self.words)
        used_hot, up_hot, top_hot, words_hot = hot
        tables, links, top = np.ones(len(word)), np.ones(len(own)), np.ones(self.words)
        upward = np.bincount(word, tables, self.words)
        for sweep in range(sweeps):
            used = np.bincount(context, tables, self.width)
            used[:CONTEXTS] = used[:CONTEXTS] * scale + used_hot
            everyone = PARENT[1] + (len(word) and tables.sum() + links.sum()) * scale + used_hot.sum()
            base = (PARENT[1] + PARENT[0] * (top.sum() * scale + top_hot.sum())) / (self.words * scale + words_hot + 1)
            likely = (upward - PARENT[0] * top + base) / everyone
            frequent = (np.bincount(following, links, CONTEXTS) * scale + up_hot - PARENT[0] * top_hot + base) / everyone
            mine = np.bincount(own, links, self.words) + loose
            tables = seat(rng, self.counts[0], (CHILD[1] + CHILD[0] * used[context]) * likely[word], CHILD[0])
            links = seat(rng, self.counts[1], (CHILD[1] + CHILD[0] * mine[own]) * frequent[following], CHILD[0])
            upward = np.bincount(word, tables, self.words)
            top = seat(rng, upward, np.full(self.words, base), PARENT[0])
            if sweep >= sweeps - keep:
                self.tables[0].append(tables)
                self.tables[1].append(links)
                self.parents.append(top)

    def totals(self) -> np.ndarray:
        """Per sample: tables here after each frequent word, tables of each after words here, all tables, the parent's; last: customers, words."""
        context, following = self.pairs[0] % self.width, self.pairs[1] % self.width
        rows = [
            np.r_[np.bincount(context, t, self.width)[:CONTEXTS], np.bincount(following, n, CONTEXTS), t.sum() + n.sum(), p.sum()]
            for t, n, p in zip(*self.tables, self.parents)
        ]
        return np.stack([*rows, np.r_[np.zeros(2 * CONTEXTS), self.counts[0].sum(), self.words]])

    def elsewhere(self) -> np.ndarray:
        """Per sample, the tables here of each rare word before."""
        return np.stack([np.bincount(self.pairs[0] % self.width, t, self.width)[CONTEXTS:-1] for t in self.tables[0]])

    def saved(self) -> bytes:
        """The whole bucket as short arrays."""
        file, arrays = io.BytesIO(), {"names": self.names, "others": self.others, "parents": np.stack(self.parents).astype("<u4")}
        for kind in (PLACES, FOLLOWERS):
            word, partner = np.divmod(self.pairs[kind], self.width)
            arrays[f"lengths{kind}"] = np.bincount(word, minlength=self.words).astype("<u4")
            arrays[f"partner{kind}"] = partner.astype("<u4" if kind == PLACES else "<u2")
            arrays[f"counts{kind}"] = self.counts[kind].astype("<u4")
            arrays[f"tables{kind}"] = np.stack(self.tables[kind]).astype("<u4")
        np.savez(file, **arrays)
        return file.getvalue()

    @classmethod
    def loaded(cls, data: bytes) -> Bucket:
        with np.load(io.BytesIO(data)) as file:
            bucket = cls(file["names"], file["others"], [], [], parents=list(file["parents"].astype(float)))
            for kind in (PLACES, FOLLOWERS):
                bucket.pairs.append(np.repeat(np.arange(bucket.words), file[f"lengths{kind}"]) * bucket.width + file[f"partner{kind}"])
                bucket.counts.append(file[f"counts{kind}"].astype(np.int64))
                bucket.tables[kind] = list(file[f"tables{kind}"].astype(float))
        return bucket


def looked_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key is among the sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def remaining(counts: np.ndarray, tables: np.ndarray, at: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Customers less the discount of their tables, 0 for pairs never seen."""
    return np.where(there, counts[at] - CHILD[0] * tables[at], 0.0) if len(counts) else np.zeros(len(at))


def parent(upward: list[np.ndarray], parents: list[np.ndarray], totals: np.ndarray) -> list[np.ndarray]:
    """Per sample, the parent's probability of each word and, last, of one never seen."""
    return [
        (np.append(u - PARENT[0] * p, 0.0) + (PARENT[1] + PARENT[0] * row[-1]) / (totals[-1, -1] + 1)) / (PARENT[1] + row[-2])
        for u, p, row in zip(upward, parents, totals)
    ]


def after(own: np.ndarray, tables: np.ndarray, customers: np.ndarray, likely: np.ndarray) -> np.ndarray:
    """Probability in a restaurant of so many tables and customers."""
    return (own + (CHILD[1] + CHILD[0] * tables) * likely) / (CHILD[1] + customers)


def seat(rng: np.random.Generator, customers: np.ndarray, new: np.ndarray, discount: float) -> np.ndarray:
    """Tables taken when ``customers`` come in one after another and ``new`` is the weight of an empty table.

    Large parties come in growing groups, whose members see the same room.
    """
    tables, seated = np.minimum(customers, 1).astype(float), 1
    waiting = np.flatnonzero(customers > 1)
    while len(waiting):
        group = np.minimum(max(1, seated // 8), customers[waiting] - seated).astype(np.int64)
        chance = new[waiting] / (new[waiting] + seated - discount * tables[waiting])
        tables[waiting] += rng.binomial(group, np.clip(chance, 0, 1))
        seated += max(1, seated // 8)
        waiting = waiting[customers[waiting] > seated]
    return tables


def bucket_of(word: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets are ranges of hashes, so each is one slice of sorted words."""
    return ((word >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def numbered(texts: pd.Series, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words after a first end mark, their numbers among the ``frequent`` ones, and the number of words of each text."""
    # Hashing takes many times the memory of a text, so a few texts are hashed at once.
    few = [part for _, part in texts.groupby(texts.str.len().cumsum() // 300_000)]
    hashed = [hashed_words(own, LETTERS) for own in ([END], *([t.encode("utf-8", "surrogatepass") + b" " + END for t in part] for part in few))]
    word, sizes = (np.concatenate([h[i] for h in hashed]) for i in (0, 2))
    at = np.minimum(np.searchsorted(frequent, word), len(frequent) - 1)
    return word, np.where(frequent[at] == word, at, RARE).astype("<u2"), sizes[1:]


def spread(word: np.ndarray, number: np.ndarray, buckets: int, place: np.ndarray | None = None) -> Iterator[dict]:
    """Up to two rows for each bucket of rare words; without a ``place`` for each word, just what is to be counted."""
    # The end mark of one text is the word before the next.
    before, word, last, number = word[:-1], word[1:], number[:-1], number[1:]
    rare, after_rare = number == RARE, last == RARE
    link = np.cumsum(rare & after_rare).astype("<u4") - np.uint32(1)
    for kind, key, partner, chosen in ((PLACES, word, last, rare), (FOLLOWERS, before, number, after_rare if place is not None else after_rare & ~rare)):
        chosen = np.flatnonzero(chosen)
        chosen = chosen[np.argsort(key[chosen], kind="stable")]
        own = key[chosen]
        starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]]) if len(own) else np.zeros(0, np.int64)
        edges = np.searchsorted(bucket_of(own[starts], buckets), np.arange(buckets + 1))
        tokens = np.r_[starts, len(own)]
        for b in np.flatnonzero(np.diff(edges)):
            low, high = edges[b], edges[b + 1]
            part = chosen[tokens[low] : tokens[high]]
            both = part[partner[part] == RARE]
            row = {"bucket": int(b), "kind": kind, "words": own[starts[low:high]].tobytes(), "lengths": np.diff(tokens[low : high + 1]).astype("<u4").tobytes(), "contexts": partner[part].tobytes()}
            if kind == PLACES:
                row["others"] = before[both].tobytes()
            if place is not None:
                row |= {"places": place[part].tobytes(), "links": link[both].tobytes()}
            yield row


def table(rows: Iterable[dict], schema: str) -> pd.DataFrame:
    return pd.DataFrame(list(rows), columns=[c.split()[0] for c in schema.split(", ")])


def short_tables(rows: Iterable[dict], schema: str) -> Iterator[pd.DataFrame]:
    """The rows in short tables, since each is held whole on its way to Spark."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(cell) for cell in row.values() if isinstance(cell, bytes))
        if size >= SHORT:
            yield table(held, schema)
            held, size = [], 0
    yield table(held, schema)


def portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts, about 3 million characters at a time, which bounds the arrays."""
    for rows in batches:
        for _, part in rows.groupby(rows["text"].str.len().cumsum() // 3_000_000):
            yield part


def read(rows: pd.DataFrame, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows[column]), kind)


def opened(rows: pd.DataFrame) -> Bucket:
    """The counts of a bucket."""
    halves = [rows[rows["kind"] == kind] for kind in (PLACES, FOLLOWERS)]
    names = np.unique(read(halves[0], "words", "<u8"))
    others, found = np.unique(read(halves[0], "others", "<u8"), return_inverse=True)
    bucket = Bucket(names, others, [], [])
    for half in halves:
        number = np.repeat(np.searchsorted(names, read(half, "words", "<u8")), read(half, "lengths", "<u4"))
        partner = read(half, "contexts", "<u2").astype(np.int64)
        partner[partner == RARE] = CONTEXTS + found if half is halves[0] else 0
        keys, counts = np.unique(number * bucket.width + partner, return_counts=True)
        bucket.pairs.append(keys)
        bucket.counts.append(counts)
    return bucket


def summed(place: np.ndarray, *values: np.ndarray) -> bytes:
    """Sums of known tokens, base score and model score over the tokens of each document that has any here."""
    found = np.flatnonzero(np.bincount(place))
    return found.astype("<u2").tobytes() + np.stack([np.bincount(place, x)[found] for x in values]).astype("<f8").tobytes()


def base_score(count: np.ndarray, tokens: float, words: float) -> np.ndarray:
    return np.log10((count + 0.5) / (tokens + 0.5 * (words + 1)))


def scored_bucket(bucket: Bucket, rows: pd.DataFrame, foreign: np.ndarray, frequent: list[np.ndarray], totals: np.ndarray) -> Iterator[dict]:
    """For each row the sums of its documents, and its halves of the pairs of rare words.

    ``frequent`` has the parent's probability of each frequent word per sample.
    """
    tokens, words = totals[-1, -2:]
    own_counts = np.append(bucket.customers(), 0)
    likely = parent(bucket.upward(), bucket.parents, totals)
    rooms = [np.append(np.bincount(bucket.pairs[1] // bucket.width, t, bucket.words) + f, 0.0) for t, f in zip(bucket.tables[1], foreign)]
    for kind in (PLACES, FOLLOWERS):
        half = rows[rows["kind"] == kind]
        at, there = looked_up(bucket.names, read(half, "words", "<u8"))
        number = np.repeat(np.where(there, at, bucket.words), read(half, "lengths", "<u4"))
        partner, place, link = read(half, "contexts", "<u2").astype(np.int64), read(half, "places", "<u2"), read(half, "links", "<u4")
        rare = partner == RARE
        near = np.where(rare, 0, partner)
        if kind == PLACES:
            at, there = looked_up(bucket.others, read(half, "others", "<u8"))
            partner[rare] = CONTEXTS + np.where(there, at, len(bucket.others))
        at, there = looked_up(bucket.pairs[kind], number * bucket.width + np.minimum(partner, bucket.width - 1))
        there &= number < bucket.words
        total, halves = np.zeros(len(number)), []
        for s, tables in enumerate(bucket.tables[kind]):
            own = remaining(bucket.counts[kind], tables, at, there)
            if kind == PLACES:
                total += after(own, totals[s, near], totals[-1, near], likely[s][number])
                halves += [own[rare], likely[s][number[rare]]]
            else:
                total += after(own, rooms[s][number], own_counts[number], frequent[s][near])
                halves.append(rooms[s][number[rare]])
        model = np.where(rare, 0.0, np.log10(total / len(bucket.tables[kind])))
        count = own_counts[number] if kind == PLACES else None
        known, base = (count > 0, base_score(count, tokens, words)) if kind == PLACES else (np.zeros(len(number)),) * 2
        halves = np.stack([*halves, place[rare] if kind == PLACES else own_counts[number[rare]]]).astype("<f4")
        edges = np.cumsum([0, *[len(p) // 2 for p in half["places"]]])
        pairs = np.r_[0, np.cumsum(rare)][edges]
        for n, name in enumerate(half["pack"]):
            part, both = slice(edges[n], edges[n + 1]), slice(pairs[n], pairs[n + 1])
            yield {"pack": name, "sums": summed(place[part], known[part], base[part], model[part]), "seconds" if kind == PLACES else "firsts": link[both].tobytes() + halves[:, both].tobytes()}


def joined(halves: pd.Series, rows: int) -> np.ndarray:
    """One half of all pairs of rare words of a pack, in order of the text."""
    parts = [np.frombuffer(h, "<u4").reshape(rows + 1, -1) for h in halves.dropna()]
    if not parts:
        return np.zeros((rows, 0))
    whole = np.concatenate(parts, 1)
    return whole[1:, np.argsort(whole[0])].view("<f4").astype(float)


def score(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", sweeps: int = 4, samples: int = 2, seed: int = 1) -> DataFrame:
    """Log10 probability of every whole text under a model of those not ``held_out``.

    Words are runs of characters other than ASCII white space, A-Z
    lower-cased, and each text ends with an end mark that counts as a word.
    All words never seen in training are one further word.  Returns ``id``
    (as text), ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (single words, half a count added to each) and ``score``.
    NULL counts as empty; repeated rows are scored one by one.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held"))
    size = texts.agg(F.count("*").alias("rows"), F.sum(F.octet_length("text").cast("long")).alias("bytes")).first()
    buckets = 1 + (size["bytes"] or 0) // 10_000_000
    # Which words count as frequent only decides where they are counted, so a sample is enough to pick them.
    picked = texts.filter(F.pmod(F.xxhash64("id", "text"), F.lit(1_000_003)) < 1_000_003 * 2_000 / max(size["rows"], 1))
    common = picked.select(F.explode(F.split(F.translate("text", UPPER, UPPER.lower()), r"[\x20\x09-\x0D]+")).alias("word")).filter("word <> ''")
    common = [r.word.encode("utf-8", "surrogatepass") for r in common.groupBy("word").count().orderBy(F.desc("count"), "word").limit(CONTEXTS - 1).collect()]
    frequent = np.unique(hashed_words([END, *common], LETTERS)[0])

    bound_batches(spark)
    wide = CONTEXTS + 1  # the last cell of a word counts it after rare words
    training = texts.filter(~F.col("held")).select("text")

    def tallied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(frequent) * wide, np.int64)
        for part in portions(batches):
            _, number, _ = numbered(part["text"], frequent)
            cell = number[1:].astype(np.int64) * wide + np.minimum(number[:-1], CONTEXTS)
            np.add.at(total, cell[number[1:] != RARE], 1)
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cells, "n": total[cells]})

    cells = training.mapInPandas(tallied, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas().sort_values("cell")
    cell, counts = cells["cell"].to_numpy(np.int64), cells["n"].to_numpy(np.int64)
    hot_counts = np.bincount(cell // wide, counts, CONTEXTS)
    inside = cell % wide < CONTEXTS
    # Every task holds these, so they are as short as they can be.
    hot_pairs = counts[inside].astype("<u4"), (cell[inside] // wide).astype("<u2"), (cell[inside] % wide).astype("<u2"), len(frequent)
    alone = Seating(*hot_pairs)
    alone.sample(np.random.default_rng(seed), 1.0, np.zeros(CONTEXTS), sweeps, 1)
    first = alone.shares()

    def paired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in portions(batches):
            word, number, _ = numbered(part["text"], frequent)
            yield from short_tables(spread(word, number, buckets), PAIRS)

    def seated(rows: pd.DataFrame, number: int) -> Bucket:
        bucket = opened(rows)
        bucket.sample(np.random.default_rng([seed, number]), buckets, first, sweeps, samples)
        return bucket

    def learned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(batches, ignore_index=True)
        number = int(rows["bucket"].iloc[0])
        bucket = seated(rows, number)
        totals, tables, saved = bucket.totals().ravel(), bucket.elsewhere(), bucket.saved()
        cells = np.flatnonzero(totals)
        edges = np.searchsorted(bucket_of(bucket.others, buckets), np.arange(buckets + 1))
        sent = [
            {"bucket": int(b), "kind": TABLES, "words": bucket.others[edges[b] : edges[b + 1]].tobytes(), "others": tables[:, edges[b] : edges[b + 1]].astype("<f4").tobytes()}
            for b in np.flatnonzero(np.diff(edges))
        ]
        sums = {"bucket": -1, "words": cells.astype("<i8").tobytes(), "others": totals[cells].astype("<f8").tobytes()}
        pieces = [{"bucket": number, "kind": MODEL, "words": saved[at : at + SHORT], "others": at.to_bytes(8, "big")} for at in range(0, len(saved), SHORT)]
        yield from short_tables([sums, *pieces, *sent], "bucket, kind, words, others")

    with shuffles_removed(spark), short_batches(spark):
        model = training.mapInPandas(paired, PAIRS).groupBy("bucket").applyInPandas(learned, "bucket int, kind int, words binary, others binary")
        # Rows are long, and a page is held whole, so its size is looked at from the first row on and not from the 100th.
        model = stored(model, "word-model", **{"parquet.page.size.row.check.min": "1"})

    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((samples + 1) * (2 * CONTEXTS + 2))
        for rows in batches:
            for cells, n in zip(rows["words"], rows["others"]):
                total[np.frombuffer(cells, "<i8")] += np.frombuffer(n, "<f8")
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cells, "n": total[cells]})

    sums = model.filter("bucket < 0").select("words", "others").mapInPandas(added, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    rest = np.zeros((samples + 1, 2 * CONTEXTS + 2))
    rest.ravel()[sums["cell"].to_numpy(np.int64)] = sums["n"]
    hot = Seating(*hot_pairs)
    hot.sample(np.random.default_rng(seed), 1.0, np.zeros(CONTEXTS), sweeps, samples, rest)
    totals = hot.totals() + np.c_[rest[:, :CONTEXTS], rest[:, -2:]]
    # Each word comes before another as often as it occurs, as end marks come before first words.
    tokens, words = hot_counts.sum() + rest[-1, -2], (hot_counts > 0).sum() + rest[-1, -1]
    totals[-1] = np.r_[hot_counts, tokens, words]
    likely = parent(hot.upward, hot.parents, totals)
    shared = spark.sparkContext.broadcast(hot)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hot = shared.value
        task = TaskContext.get().partitionId()
        for n, part in enumerate(portions(batches)):
            word, number, sizes = numbered(part["text"], frequent)
            place = np.repeat(np.arange(len(sizes), dtype="<u2"), sizes)
            found = number[1:] != RARE
            own, context = number[1:][found].astype(np.int64), number[:-1][found].astype(np.int64)
            near, count, model = context != RARE, totals[-1, own], np.zeros(len(own))
            model[near] = np.log10(hot.predict(own[near], context[near], totals))
            documents = {
                "bucket": (task + n) % buckets, "kind": DOCUMENTS, "ids": json.dumps([None if i is None else str(i) for i in part["id"]]).encode(), "tokens": sizes.astype("<i8").tobytes(),
                "held": part["held"].to_numpy(bool).tobytes(), "sums": summed(place[found], count > 0, base_score(count, *totals[-1, -2:]), model),
            }
            yield from short_tables((row | {"pack": f"{task}-{n}"} for row in chain([documents], spread(word, number, buckets, place))), PACK)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(batches, ignore_index=True)
        kind = rows["kind"]
        yield rows[kind == DOCUMENTS].reindex(columns=[c.split()[0] for c in SUMS.split(", ")])
        places = rows[kind.isin([PLACES, FOLLOWERS])]
        if not len(places):
            return
        saved = rows[kind == MODEL].sort_values("others")["words"]
        bucket = Bucket.loaded(b"".join(saved)) if len(saved) else seated(places[:0], 0)
        foreign = np.zeros((samples, bucket.words))
        for words, tables in zip(rows["words"][kind == TABLES], rows["others"][kind == TABLES]):
            foreign[:, np.searchsorted(bucket.names, np.frombuffer(words, "<u8"))] += np.frombuffer(tables, "<f4").reshape(samples, -1)
        yield from short_tables(scored_bucket(bucket, places, foreign, likely, totals), SUMS)

    def finished(rows: pd.DataFrame) -> pd.DataFrame:
        head = rows[rows["ids"].notna()].iloc[0]
        sizes = np.frombuffer(head["tokens"], "<i8")
        total = np.zeros((3, len(sizes)))
        for sums in rows["sums"]:
            found = np.frombuffer(sums, "<u2", len(sums) // 26)  # 2 bytes for a document and 8 for each sum
            total[:, found] += np.frombuffer(sums, "<f8", offset=2 * len(found)).reshape(3, -1)
        seconds, firsts = joined(rows["seconds"], 2 * samples + 1), joined(rows["firsts"], samples + 1)
        chance = sum(after(seconds[2 * s], firsts[s], firsts[-1], seconds[2 * s + 1]) for s in range(samples)) / samples
        total[2] += np.bincount(seconds[-1].astype(np.int64), np.log10(chance), len(sizes))
        return pd.DataFrame({"id": json.loads(head["ids"]), "held_out": np.frombuffer(head["held"], bool), "n_tokens": sizes, "n_known": total[0].astype(np.int64), "base_score": total[1], "score": total[2]})

    columns = [F.col(c) if c in model.columns else F.lit(None).cast(kind).alias(c) for c, kind in (c.split() for c in PACK.split(", "))]
    known, batches = model.filter("bucket >= 0").select(columns), min(BATCHES, buckets)
    parts = []
    with shuffles_removed(spark), short_batches(spark):
        for n in range(batches):
            batch = texts.filter(F.pmod(F.xxhash64("id", "text"), F.lit(batches)) == n)
            sums = batch.mapInPandas(packed, PACK).union(known).groupBy("bucket").applyInPandas(scored, SUMS)
            result = sums.groupBy("pack").applyInPandas(finished, "id string, held_out boolean, n_tokens long, n_known long, base_score double, score double")
            parts.append(stored(result, "text-scores"))
    return reduce(DataFrame.union, parts).withColumn("train_tokens", F.lit(int(tokens)).cast("long"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document, learned from four fifths of them.

    Columns: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` and ``score``.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = score(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
    return found.select(F.col("id").cast("long").alias("doc_id"), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
