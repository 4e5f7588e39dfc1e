"""Word frequencies over text lines.

Tokens come from :mod:`logsift.functions.tokenize` and are exploded inside
the JVM.  Counting is a ``groupBy`` with map-side partial aggregation, so
very frequent words ("the") are summed inside each task before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.tokenize import tokens


def explode_tokens(df: DataFrame, mode: str, text_col: str = "line", lowercase: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: the ``keep`` columns and ``word``."""
    return df.select(*keep, F.explode(tokens(F.col(text_col), mode, lowercase)).alias("word"))


def word_counts(df: DataFrame, mode: str, text_col: str = "line", lowercase: bool = True) -> DataFrame:
    """``word, n``: occurrences of every token over all rows."""
    return explode_tokens(df, mode, text_col, lowercase).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def counts_per_document(df: DataFrame, mode: str, doc_col: str, text_col: str = "line") -> DataFrame:
    """``<doc_col>, word, n``: occurrences of every word in every document."""
    return explode_tokens(df, mode, text_col, keep=(doc_col,)).groupBy(doc_col, "word").agg(F.count(F.lit(1)).alias("n"))


def document_frequency(df: DataFrame, mode: str, doc_col: str, text_col: str = "line") -> DataFrame:
    """``word, books, n``: in how many documents each word occurs, and how often.

    Counted per (document, word) first, so a frequent word is spread over
    as many tasks as there are documents before the second aggregation.
    """
    per_doc = counts_per_document(df, mode, doc_col, text_col)
    return per_doc.groupBy("word").agg(F.count(F.lit(1)).alias("books"), F.sum("n").alias("n"))


def postings(df: DataFrame, mode: str, doc_col: str, line_col: str = "line_no", text_col: str = "line") -> DataFrame:
    """``word, <doc_col>, n, lines``: how often and on which lines each document holds each word.

    Every line number comes once, in ascending order.  Words are counted per
    line first, so a line that repeats a word, or comes twice, moves once.  One
    row is as long as the lines of one document that hold its word.
    """
    per_line = explode_tokens(df, mode, text_col, keep=(doc_col, line_col)).groupBy("word", doc_col, line_col).agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("word", doc_col).agg(F.sum("n").alias("n"), F.sort_array(F.collect_list(line_col)).alias("lines"))


def keywords(df: DataFrame, mode: str, doc_col: str, k: int = 10, text_col: str = "line") -> DataFrame:
    """The ``k`` words that best set each document apart: ``<doc_col>, rank, word, n, books, score``.

    A word scores its occurrences in the document times the logarithm of all
    documents by those that hold it, rounded to six decimals; ties go by word.
    Words that every document holds are left out.  Spark keeps the first ``k``
    rows of each document in every task before it shuffles them.
    """
    per_doc = counts_per_document(df, mode, doc_col, text_col)
    total = df.agg(F.count_distinct(doc_col)).scalar()
    spread = per_doc.groupBy("word").agg(F.count(F.lit(1)).alias("books")).select(F.struct("word").alias("same"), "books")
    # Keyed by a struct, both sides are shuffled for the join alone, so Spark can split a word that every document has.
    scored = per_doc.join(spread.filter(F.col("books") < total), F.struct("word") == F.col("same")).withColumn("score", F.round(F.col("n") * F.ln(total / F.col("books")), 6))
    best = Window.partitionBy(doc_col).orderBy(F.col("score").desc(), F.col("word").asc())
    return scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(doc_col, "rank", "word", "n", "books", "score")


def heavy_hitters(
    df: DataFrame, mode: str, support: float, error: float, work_dir: str, text_col: str = "line", groups: int = 200
) -> DataFrame:
    """Approximate frequent words in one pass over the text.

    Returns every word whose exact count exceeds ``support * T`` (T is the
    number of tokens), possibly words above ``(support - error) * T``, and
    nothing else.  Each ``n`` lies between the exact count and the exact count
    plus ``error * T``.

    Every task keeps a frequent-items sketch.  A sketch tracking ``m`` words
    overestimates by less than ``3.5 * T / m``, which sets ``m``.  The sketches
    are merged in ``groups`` of partitions first and written to ``work_dir``,
    so the last task merges ``groups`` sketches however long the text is.
    """
    tracked = math.ceil(3.5 / error)
    most = math.ceil(1 / (support - error))  # so many words can exceed support - error
    toks = explode_tokens(df, mode, text_col).withColumn("part", F.spark_partition_id() % groups)
    sketches = toks.groupBy("part").agg(
        F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("sketch"), F.count(F.lit(1)).alias("tokens")
    )
    sketches.write.mode("overwrite").parquet(work_dir)
    # A grouped aggregate, even by a constant, skips tasks without rows; a sketch of nothing cannot be merged.
    merged = df.sparkSession.read.schema(sketches.schema).parquet(work_dir).groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("tokens").alias("tokens")
    )
    found = merged.select("tokens", F.expr(f"inline(approx_top_k_estimate(sketch, {most}))"))
    return found.filter(F.col("count") > F.lit(support) * F.col("tokens")).select(F.col("item").alias("word"), F.col("count").alias("n"))
