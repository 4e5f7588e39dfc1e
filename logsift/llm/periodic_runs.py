"""Find stretches of words that repeat with a short period, and collapse them to one period.

A run of period p and at least four periods holds three periods of places whose
word equals the one p further on, so one of them lies on a grid of step 3p.  All
grid places of all periods together are few (a harmonic sum).  From each whose
word recurs, the match is extended both ways by asking how far two suffixes of
the text agree.

Such a question is answered with a difference cover: any two places reach a pair
of sampled places after the same few words.  Those words are compared directly.
Only sampled suffixes are sorted, by blocks of words, and the smallest common
prefix between two of them in that order is looked up in a sparse table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.hashing import BASE, mixed
from logsift.llm.texts import bound_batches, free_name

#: Any difference modulo STEP is one between two members of COVER.
STEP, COVER = 31, (0, 1, 3, 8, 12, 18)
#: Words until the places x and y, given x and (y - x) modulo STEP, are both sampled.
AHEAD = np.array([[min((a - x) % STEP for a in COVER if (a + d) % STEP in COVER) for d in range(STEP)] for x in range(STEP)])
GRID = 1_000_000  # grid places looked at in one go
RUNS_TYPE = "struct<runs: array<struct<start: int, length: int, period: int>>, collapsed: string>"


class Suffixes:
    """Tells how many words two suffixes of a text have in common.

    The text must end in a word that occurs nowhere else.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.words = words

    @cached_property
    def sampled(self) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Index of each sampled place, its rank, and a sparse table of common blocks between neighbours in rank order."""
        places = np.flatnonzero(np.isin(np.arange(len(self.words)) % STEP, COVER))
        count = len(places)
        index = np.full(len(self.words) + STEP, count)
        index[places] = np.arange(count)
        # Nothing follows the last word, so every suffix has a block that holds it and no two are equal.
        codes, block = np.append(mixed((self.words.astype(np.uint64) + np.uint64(1)) * BASE), np.zeros(STEP, np.uint64)), np.zeros(count, np.uint64)
        for k in range(STEP):
            block = block * BASE + codes[places + k]
        # Ranks by 1, 2, 4 ... blocks, and the sampled place after those blocks.
        rank, after = np.unique(block, return_inverse=True)[1], np.append(index[places + STEP], count)
        levels = [(np.append(rank, -1), after)]
        while count and rank.max() < count - 1:
            rank = np.unique((rank + 1) * (count + 1) + levels[-1][0][after[:-1]] + 1, return_inverse=True)[1]
            after = after[after]
            levels.append((np.append(rank, -1), after))
        order = np.argsort(rank)
        one, other, common = order[:-1], order[1:], np.zeros(max(count - 1, 0), np.int64)
        for k, (ranks, further) in reversed(list(enumerate(levels))):
            same = (ranks[one] == ranks[other]) & (one < count)
            common += same << k
            one, other = np.where(same, further[one], one), np.where(same, further[other], other)
        table = [common]
        while 2 << (len(table) - 1) <= len(common):
            half = 1 << (len(table) - 1)
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        return index, rank, table

    def _compared(self, one: np.ndarray, other: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Words in common, up to ``most``, found by looking at them."""
        common, left = np.zeros(len(one), np.int64), np.arange(len(one))
        for k in range(STEP):
            left = left[most[left] > k]
            left = left[self.words[one[left] + k] == self.words[other[left] + k]]
            if not len(left):
                break
            common[left] += 1
        return common

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Words that the suffixes at ``one`` and the later ``other`` have in common."""
        ahead = AHEAD[one % STEP, (other - one) % STEP]
        found = self._compared(one, other, ahead)
        on = np.flatnonzero(found == ahead)
        if len(on):
            index, rank, table = self.sampled
            a, b = rank[index[one[on] + ahead[on]]], rank[index[other[on] + ahead[on]]]
            low, high = np.minimum(a, b), np.maximum(a, b)
            level = np.frexp((high - low).astype(float))[1] - 1
            blocks = np.empty(len(on), np.int64)
            for k in np.unique(level):
                at = level == k
                blocks[at] = np.minimum(table[k][low[at]], table[k][high[at] - (1 << k)])
            found[on] += blocks * STEP
            found[on] += self._compared(one[on] + found[on], other[on] + found[on], np.full(len(on), STEP))
        return found


def find_runs(texts: list[np.ndarray], periods: int, least: int) -> list[np.ndarray]:
    """``start, length, period`` of the runs in each text, given as arrays of word numbers, by start and period."""
    sizes = np.array([len(t) for t in texts])
    # A word of its own stands before, between and after the texts, so nothing matches across them.
    first = np.cumsum(sizes + 1) - sizes
    words = np.empty(sizes.sum() + len(texts) + 1, np.int64)
    words[np.append(0, first + sizes)] = -1 - np.arange(len(texts) + 1)
    for at, text in zip(first, texts):
        words[at : at + len(text)] = text
    forward, backward = Suffixes(words + len(texts) + 1), Suffixes(words[::-1] + len(texts) + 1)

    most = sizes // periods
    text = np.repeat(np.arange(len(texts)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    step = (periods - 1) * period
    places = (sizes[text] - period + step - 1) // step
    found, until = [np.empty((0, 3), np.int64)], np.cumsum(places)
    begin = 0
    while begin < len(text):
        end = max(begin + 1, np.searchsorted(until, until[begin] - places[begin] + GRID))
        n = places[begin:end]
        p = np.repeat(period[begin:end], n)
        at = np.repeat(first[text[begin:end]], n) + (np.arange(len(p)) - np.repeat(np.cumsum(n) - n, n)) * (periods - 1) * p
        same = words[at] == words[at + p]
        at, p = at[same], p[same]
        after = forward.common(at, at + p)
        last = len(words) - 1
        before = backward.common(last - (at + p) + 1, last - at + 1)
        length = before + after + p
        run = length >= np.maximum(least, periods * p)
        found.append(np.stack([at - before, length, p], 1)[run])
        begin = end
    # A multiple of a run's period gives the same run again; the smallest period counts.
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[new]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    own = np.searchsorted(runs[:, 0], first)
    return [part - [at, 0, 0] for part, at in zip(np.split(runs, own[1:]), first)]


def _collapsed(texts: list[str], periods: int, least: int) -> pa.Array:
    """Runs and collapsed text of each text."""
    split = [t.encode("utf-8", "surrogatepass").split() for t in texts]
    ends = np.cumsum([len(x) for x in split])
    flat = np.empty(ends[-1], object)
    flat[:] = [w for x in split for w in x]
    runs = find_runs(np.split(pd.factorize(flat)[0], ends[:-1]), periods, least)
    short = []
    for words, found in zip(split, runs):
        if len(found):
            # Words of a run after its first period go; open runs are counted along the text.
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, found[:, 0] + found[:, 2], 1)
            np.add.at(change, found[:, 0] + found[:, 1], -1)
            words = [w for w, open_runs in zip(words, np.cumsum(change)) if not open_runs]
        short.append(b" ".join(words))
    rows = np.concatenate(runs).astype(np.int32)
    triples = pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(3)], ["start", "length", "period"])
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0] + [len(x) for x in runs]), pa.int32()), triples)
    return pa.StructArray.from_arrays([lists, pa.array(short, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def collapse_runs(
    docs: DataFrame, text_col: str = "text", periods: int = 4, least: int = 6, runs: str = "runs", collapsed: str = "collapsed",
) -> DataFrame:
    """``docs`` with their periodic runs of words, and the text with each run cut to its first period.

    Words are what white space (space, tab to carriage return) separates.  A
    run is a stretch of ``periods`` smallest periods and ``least`` words or
    more that can't be extended with that period.  ``runs`` lists ``start``
    (word number from 0), ``length`` and ``period`` by start, then period;
    ``collapsed`` has the kept words joined by one space.  A NULL text has no
    runs and collapses to an empty one, like an empty text.  New columns whose
    names are taken get underscores added.  Every row is handled by itself.
    """

    @F.arrow_udf(RUNS_TYPE)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            done, chunk, length = [], [], 0
            for text in batch.to_pylist():
                chunk.append(text)
                length += len(text)
                if length > 1_000_000:  # bounds the arrays, not the texts
                    done.append(_collapsed(chunk, periods, least))
                    chunk, length = [], 0
            if chunk:
                done.append(_collapsed(chunk, periods, least))
            yield pa.concat_arrays(done)

    bound_batches(docs.sparkSession)
    both = free_name(docs, "both")
    named = docs.withColumn(both, found(F.coalesce(F.col(text_col), F.lit(""))))
    return named.select(*[named[c] for c in docs.columns], F.col(f"{both}.runs").alias(free_name(docs, runs)), F.col(f"{both}.collapsed").alias(free_name(docs, collapsed)))


def run_summary(docs: DataFrame) -> DataFrame:
    """The runs of each document (``doc_id``, ``text``) in brief.

    Columns: ``doc_id``, ``n_runs``; ``start``, ``length``, ``period`` and
    ``exponent_milli`` (length by period, in thousandths) of the run with most
    periods, or NULLs; SHA-256 of the list of runs and of the collapsed text.
    """

    def whole(c: Column) -> Column:
        return c.cast("long")

    listed = collapse_runs(docs.select("doc_id", "text"))
    # The most periods first, then the smallest start and period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return listed.withColumn("best", best).select(
        "doc_id", whole(F.size("runs")).alias("n_runs"), *[whole(F.col(f"best.{c}")).alias(c) for c in ("start", "length", "period")],
        F.call_function("div", 1000 * whole(F.col("best.length")), whole(F.col("best.period"))).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
