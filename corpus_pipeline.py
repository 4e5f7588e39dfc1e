"""Prepare a document collection for training a language model.

Five stages, each reading what the one before it kept: drop texts in no known
language, delete passages that earlier documents already hold, keep one
document of each group of near copies, drop documents that contain benchmark
passages, and encode the rest as SentencePiece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm import decontaminate, language_id, line_dedup, pieces, similar_texts
from logsift.llm.texts import stored
from logsift.sources.lines import read_table

REMOVED = "removed_lines"


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in a language that the labelled ones teach."""
    found = language_id.identify(docs, language_id.train(docs))
    return found.filter("lang_accepted").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without later repeats of 50 words or more; documents made of nothing else go."""
    kept = line_dedup.remove_repeated_lines(docs, removed=REMOVED)
    changed = F.col(REMOVED) > 0
    kept = kept.filter(~changed | F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of similar texts."""
    return similar_texts.keep_one_of_each(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    return decontaminate.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, lang, source, ids`` of every document."""
    return pieces.encode(docs, pieces.read_model()).select("doc_id", "lang", "source", "ids")


STAGES = [
    ("language", known_language),
    ("repeated passages", without_repeated_passages),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark_passages),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
