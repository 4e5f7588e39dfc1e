"""Language identification with character n-gram models.

Each language has an interpolated Kneser-Ney model of its characters, learned
from a bounded sample of labelled passages.  All n-grams of one order share a
sorted array of hashes, with the log probability under every language beside
it, so that one binary search scores a character for all languages at once;
n-grams that no language has seen back off to the next shorter order.  A text
gets the language with the lowest cross-entropy per character, and is
rejected when that entropy is far above what labelled texts of the language
show.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.texts import bound_batches, free_name
from logsift.sources.lines import read_table

UNKNOWN = "und"
#: Mixes one more character into an n-gram's hash.
STEP = np.uint64(0x9E3779B97F4A7C15)
#: Code points there are; an unseen character is equally likely to be any of them.
CHARACTERS = 0x110000


def characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, each between two blanks, and the number of characters of each.

    Letters are lower-cased; digits, punctuation and white space become one
    blank each, so numbers and layout say nothing about the language.
    """
    folded = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(folded).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where((codes < 0x80) & ((codes < 97) | (codes > 122)), np.uint32(32), codes)
    return codes, np.array([len(t) for t in folded], np.int64)


def ngrams(codes: np.ndarray, order: int) -> list[np.ndarray]:
    """Hashes of the n-grams that end at each character, for n from 1 to ``order``.

    The hash of (n-gram without its last character) is the entry one place to the left.
    """
    single = (codes.astype(np.uint64) + np.uint64(1)) * STEP
    grams = [single ^ (single >> np.uint64(29))]
    for _ in range(1, order):
        longer = np.zeros_like(single)
        longer[1:] = (grams[-1][:-1] * np.uint64(0xBF58476D1CE4E5B9) + single[1:]) * STEP
        grams.append(longer ^ (longer >> np.uint64(32)))
    return grams


def _places(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each wanted hash in the sorted ``keys`` and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModels:
    """Kneser-Ney models of several languages over shared, sorted n-gram hashes.

    ``keys[n]`` are the hashes of order n+1, ``logs[n]`` their log2
    probabilities and ``backoff[n]`` the log2 weights they give, as contexts,
    to the shorter order; both have one column per language, as has
    ``unseen``, for characters that no language has.  ``limits`` holds
    the mean and spread of a labelled character's cross-entropy per language.
    """

    languages: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]
    backoff: list[np.ndarray]
    unseen: np.ndarray
    limits: np.ndarray | None = None

    @classmethod
    def fit(cls, languages: list[str], passages: dict[str, list[str]], order: int) -> LanguageModels:
        """Count the passages of each language and smooth the counts."""
        counted, everything = {}, [[] for _ in range(order)]
        for language in languages:
            codes, sizes = characters(passages[language])
            grams, place = ngrams(codes, order), np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            rows = []
            for n in range(order):
                ends = np.flatnonzero(place >= max(n, 1))
                keys, first, times = np.unique(grams[n][ends], return_index=True, return_counts=True)
                end = ends[first]
                context = grams[n - 1][end - 1] if n else np.zeros(len(end), np.uint64)
                rows.append([keys, times.astype(float), context, grams[n - 1][end] if n else context])
                everything[n].append(keys)
            # Below the longest order a count is the number of different characters seen before the n-gram.
            for n in range(order - 1):
                shorter, different = np.unique(rows[n + 1][3], return_counts=True)
                at, there = _places(shorter, rows[n][0])
                rows[n][1] = np.where(there, different[at], 1.0)
            counted[language] = rows
        keys = [np.unique(np.concatenate(k)) for k in everything]
        model = cls(languages, keys, [], [], np.zeros(len(languages)))
        shape = [(len(k), len(languages)) for k in keys]
        model.backoff = [np.zeros(s, np.float32) for s in shape]
        for n in range(order):
            logs = np.zeros(shape[n], np.float32)
            for column, language in enumerate(languages):
                own, times, context, shorter = counted[language][n]
                once, twice = (times == 1).sum(), (times == 2).sum()
                discount = once / (once + 2 * twice) if once and twice else 0.5
                contexts, group = np.unique(context, return_inverse=True)
                total, kinds = np.bincount(group, times), np.bincount(group)
                share = discount * kinds / total
                if n:
                    at, _ = _places(keys[n - 1], contexts)
                    model.backoff[n - 1][at, column] = np.log2(share)
                # Every n-gram any language has: what the shorter order gives, plus the language's own counts.
                lower, weight = model._shorter(n, counted, column, keys[n])
                if not n:
                    weight = np.full(len(keys[0]), share[0])
                    model.unseen[column] = np.log2(share[0] / CHARACTERS)
                probability = weight * lower
                at, _ = _places(keys[n], own)
                probability[at] += (times - discount) / total[group]
                logs[:, column] = np.log2(probability)
            model.logs.append(logs)
        return model

    def _shorter(self, n: int, counted: dict, column: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every n-gram in ``keys``: its probability one order lower and its context's weight for that."""
        if not n:
            return np.full(len(keys), 1 / CHARACTERS), np.ones(len(keys))
        context, shorter = np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.uint64)
        for rows in counted.values():
            at, _ = _places(keys, rows[n][0])
            context[at], shorter[at] = rows[n][2], rows[n][3]
        at, _ = _places(self.keys[n - 1], shorter)
        weight, _ = _places(self.keys[n - 1], context)
        return 2.0 ** self.logs[n - 1][at, column].astype(float), 2.0 ** self.backoff[n - 1][weight, column].astype(float)

    def entropy(self, texts: list[str]) -> np.ndarray:
        """Cross-entropy in bits per character of each text under each language."""
        codes, sizes = characters(texts)
        order = len(self.keys)
        grams = ngrams(codes, order)
        starts = np.cumsum(sizes) - sizes
        place = np.arange(len(codes)) - np.repeat(starts, sizes)
        bits = np.zeros((len(codes), len(self.languages)), np.float32)
        left = np.flatnonzero(place > 0)
        for n in range(order - 1, -1, -1):
            fits = place[left] >= n
            ready = left[fits]
            at, there = _places(self.keys[n], grams[n][ready])
            bits[ready[there]] += self.logs[n][at[there]]
            missed = ready[~there]
            if n:
                at, there = _places(self.keys[n - 1], grams[n - 1][missed - 1])
                bits[missed[there]] += self.backoff[n - 1][at[there]]
            else:
                bits[missed] += self.unseen
            left = np.concatenate([missed, left[~fits]])
        return -np.add.reduceat(bits, starts, axis=0, dtype=np.float64) / (sizes - 1)[:, None]

    def calibrate(self, texts: dict[str, list[str]]) -> None:
        """Learn how the cross-entropy of a language's own texts varies."""
        limits = []
        for column, language in enumerate(self.languages):
            own = self.entropy(texts[language])[:, column]
            middle = np.median(own)
            limits.append((middle, max(1.4826 * np.median(np.abs(own - middle)), 0.02)))
        self.limits = np.array(limits)

    def predict(self, texts: list[str], patience: float, length: int) -> pd.DataFrame:
        """``language``, ``score`` and ``accepted`` of texts that hold a letter.

        The excess of the cross-entropy over the language's middle value is
        measured in spreads of a passage of ``length`` characters, wider for
        shorter texts.  ``score`` falls from 1 through one half at
        ``patience`` spreads, where rejection begins, towards 0.
        """
        entropy = self.entropy(texts)
        best = entropy.argmin(axis=1)
        middle, spread = self.limits[best].T
        sizes = np.array([len(t) for t in texts])
        spread = spread * np.sqrt(np.maximum(1, length / np.maximum(sizes, 1)))
        excess = (entropy[np.arange(len(best)), best] - middle) / spread
        score = 1 / (1 + np.exp(np.clip((excess - patience) * 4 / patience, -50, 50)))
        return pd.DataFrame({"language": np.array(self.languages, object)[best], "score": score, "accepted": excess <= patience})


def train(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
    order: int = 4, passages: int = 4000, length: int = 500,
) -> LanguageModels | None:
    """Fit one model per label from about ``passages`` passages of ``length`` characters in all.

    The passages are drawn from anywhere in the labelled texts by a hash of
    their content, evenly over the languages, and a fifth of them sets the
    rejection limits.  This bounds the model whatever the size of the table.
    Returns None when nothing is labelled.
    """
    texts = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    amounts = {r.lang: r.n for r in texts.groupBy("lang").agg(F.sum(F.ceil(F.length("text") / length)).alias("n")).collect()}
    if not amounts:
        return None
    share = passages / len(amounts)
    rate = F.coalesce(*[F.when(F.col("lang") == k, min(1.0, share / n)) for k, n in amounts.items()])
    pieces = (
        texts.withColumn("at", F.explode(F.sequence(F.lit(1), F.length("text"), F.lit(length))))
        .filter(F.pmod(F.xxhash64("text", "at"), F.lit(1_000_003)) < rate * 1_000_003)
        .select("lang", F.substring("text", F.col("at"), F.lit(length)).alias("piece"), F.xxhash64("at", "text").alias("draw"))
        .filter(F.col("piece").rlike(r"\p{L}")).toPandas().sort_values(["lang", "draw"], kind="stable")
    )
    by_lang = {k: list(g) for k, g in pieces.groupby("lang")["piece"]}
    languages = sorted(by_lang)
    fitted = LanguageModels.fit(languages, {k: v[len(v) // 5 :] for k, v in by_lang.items()}, order)
    fitted.calibrate({k: v[: max(1, len(v) // 5)] for k, v in by_lang.items()})
    return fitted


def identify(docs: DataFrame, models: LanguageModels | None, text_col: str = "text", patience: float = 20.0, length: int = 500) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_accepted`` to every row, from the whole text.

    A text that is NULL or has no letter is ``und`` with score 0 and is not
    accepted; so is every text when there is no model.  Among equal languages
    the first in order wins.  Columns of these names are replaced.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(models)
    result, columns = free_name(docs, "identified"), ["lang_pred", "lang_score", "lang_accepted"]

    @F.pandas_udf("lang_pred string, lang_score double, lang_accepted boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        models = shared.value
        for texts in batches:
            out = pd.DataFrame({"language": UNKNOWN, "score": 0.0, "accepted": False}, index=texts.index)
            rows, size = [], 0
            usable = [i for i, t in enumerate(texts) if models and t and any(map(str.isalpha, t))]
            for i in usable:
                rows.append(i)
                size += len(texts.iloc[i])
                if size > 500_000 or i == usable[-1]:  # bounds the arrays, not the texts
                    out.iloc[rows] = models.predict([texts.iloc[k] for k in rows], patience, length).to_numpy()
                    rows, size = [], 0
            yield out.astype({"score": float, "accepted": bool}).set_axis(columns, axis=1)

    found = docs.drop(*columns).withColumn(result, predict(F.col(text_col)))
    return found.select("*", *[F.col(f"{result}.{c}") for c in columns]).drop(result)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones.

    Columns: ``doc_id``, ``held_out`` (not learned from), ``lang_pred``,
    ``score``, ``accepted``.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    models = train(docs.filter(~held_out))
    found = identify(docs.select("doc_id", held_out.alias("held_out"), "text"), models)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), F.col("lang_accepted").alias("accepted"))
