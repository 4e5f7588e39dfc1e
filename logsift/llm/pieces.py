"""Encode texts as SentencePiece ids and decode them again.

The segmentation with the highest total piece score is found by a streaming
Viterbi search.  It only keeps the positions that a piece starting here can
still reach, at most the longest piece ahead; whenever all surviving paths
run through one boundary, the ids up to it are final and are given out.
Texts of any length therefore need a small, constant search window.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.texts import bound_batches, free_name
from logsift.sources.lines import read_table

SPACE = "▁"


class PieceCoder:
    """Viterbi encoder and decoder for the vocabulary of one SentencePiece model file."""

    def __init__(self, model: bytes, remembered: int = 800_000):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        special = [self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i) for i in ids]
        self.byte_ids = {int(self.model.id_to_piece(i)[1:-1], 16): i for i in ids if self.model.is_byte(i)}
        pieces = {self.model.id_to_piece(i): (self.model.get_score(i), i) for i in ids if not special[i] and not self.model.is_byte(i)}
        #: Score and id of every piece.
        self.pieces = pieces
        #: The same by first character: the ways to go on from there, and the score and id of the piece so far, or None.
        self.tree: dict[str, tuple] = {}
        for p in pieces:
            ways = self.tree
            for n, character in enumerate(p, 1):
                ways = ways.setdefault(character, ({}, *pieces.get(p[:n], (None, None))))[0]
        self.longest = max(map(len, pieces), default=1)
        self.unknown = (min((s for s, _ in pieces.values()), default=0) - 10, -1)
        self.bytes_of = [b"" if special[i] else self.model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for byte, i in self.byte_ids.items():
            self.bytes_of[i] = bytes([byte])
        # No piece spans a place before a space mark or between characters of different groups, so every
        # path has a boundary there and the stretches between can be encoded, and remembered, alone.
        groups: list[set[str]] = []
        for joined in {frozenset(p) - {SPACE} for p in pieces if len(p) > 1}:
            touching = [g for g in groups if g & joined]
            groups = [g for g in groups if not g & joined] + [set(joined).union(*touching)]
        spanned = any(SPACE in p.lstrip(SPACE) for p in pieces)
        runs = "|".join(f"[{''.join(map(re.escape, sorted(g)))}]+" for g in sorted(groups, key=len, reverse=True) if g)
        self.stretches = re.compile("(?s).+" if spanned or not runs else f"(?s){SPACE}*(?:{runs})|{SPACE}+|.")
        self.known: dict[str, bytes] = {}
        self.remembered = remembered

    def search(self, text: str) -> Iterator[int]:
        """Ids of the best segmentation, given out as soon as they are certain; equal scores prefer the longer last piece."""
        best, back = {0: 0.0}, {}
        committed = 0
        length, tree, window, none = len(text), self.tree, 4 * self.longest, float("-inf")
        for start in range(length):
            score = best.pop(start)
            after = end = start + 1
            found = tree.get(text[start])
            if found is None or found[1] is None:
                total = score + self.unknown[0]
                if total > best.get(end, none):
                    best[end], back[end] = total, (start, self.unknown[1])
            while found:
                ways, value, piece = found
                if value is not None:
                    total = score + value
                    if total > best.get(end, none):
                        best[end], back[end] = total, (start, piece)
                if end == length or not ways:
                    break
                found = ways.get(text[end])
                end += 1
            if after - committed < window and after < length:
                continue
            meeting = self._meeting(best, back, committed)
            if meeting > committed:
                path, at = [], meeting
                while at > committed:
                    path.append((at, *back[at]))
                    at = back[at][0]
                for end, begin, piece in reversed(path):
                    yield from [piece] if piece >= 0 else self._spelled(text[begin:end])
                back = {end: link for end, link in back.items() if link[0] >= meeting}
                committed = meeting

    @staticmethod
    def _meeting(best: dict, back: dict, committed: int) -> int:
        """The last boundary that the paths to all live positions share."""
        ends = set(best)
        while len(ends) > 1:
            latest = max(ends)
            ends.remove(latest)
            ends.add(back[latest][0] if latest > committed else committed)
        return ends.pop()

    def _spelled(self, character: str) -> list[int]:
        """A character without a piece: its UTF-8 bytes, or the unknown id where the model has no bytes."""
        if not self.byte_ids:
            return [self.model.unk_id()]
        return [self.byte_ids[b] for b in character.encode("utf-8", "replace")]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text after the model's own normalisation."""
        return np.frombuffer(b"".join(map(self._stretch, self.stretches.findall(self.model.normalize(text)))), np.int32)

    def _stretch(self, text: str) -> bytes:
        ids = self.known.get(text)
        if ids is None:
            ids = np.fromiter(self.search(text), np.int32).tobytes()
            if len(text) <= 64:
                if len(self.known) >= self.remembered:
                    self.known.clear()
                self.known[text] = ids
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the blank that encoding puts in front; broken bytes become U+FFFD."""
        text = b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=1)
def coder(model: bytes) -> PieceCoder:
    """One coder per Python worker, so that tasks share the stretches it remembers."""
    return PieceCoder(model)


def read_model(model_file: str | None = None) -> bytes:
    """A model file on the driver, by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names."""
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode(docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add the ids of every whole text; NULL gives NULL, an empty text no ids."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = coder(shared.value)
        for texts in batches:
            yield pd.Series([None if t is None else encoder.encode(t) for t in texts], dtype=object)

    return docs.withColumn(ids_col, ids(F.col(text_col)))


def decode(encoded: DataFrame, model: bytes, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add the text of every array of ids; NULL gives NULL."""
    bound_batches(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = coder(shared.value)
        for ids in batches:
            yield pd.Series([None if i is None else decoder.decode(np.asarray(i)) for i in ids], dtype=object)

    return encoded.withColumn(text_col, texts(F.col(ids_col)))


def encoded_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document as ids, decoded again to check it.

    Columns: ``doc_id``, ``ids``, ``n_ids`` and ``exact``: the ids give the
    text back (a text holding U+2581 itself, the mark for a blank, does not).
    """
    model = read_model(model_file)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    back = free_name(docs, "decoded")
    checked = decode(encode(docs, model), model, text_col=back)
    return checked.select("doc_id", "ids", F.size("ids").alias("n_ids"), (F.col(back) == F.col("text")).alias("exact"))
