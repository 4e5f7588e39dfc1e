"""Word-frequency reports over the prose books and partial counts.

Every row of ``prose_lines`` counts, whatever its book.  The tokenizer rules
are described in :mod:`logsift.functions.tokenize`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators.relational import merge_counts, sort_by_count, top_k
from logsift.operators.words import document_frequency, heavy_hitters, keywords, postings, word_counts
from logsift.plans import inputs
from logsift.sources.lines import read_table
from logsift.sources.reports import read_text_lines, read_tsv, write_tsv


def prose_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prose_lines")


def _counts(spark: SparkSession, data_dir: str, mode: str, lowercase: bool = True) -> DataFrame:
    return word_counts(prose_lines(spark, data_dir), mode, lowercase=lowercase)


def word_count_ranked(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole vocabulary under the punctuation rule, by descending count.

    Written as a tab-separated ``n, word`` report in total order (range
    partitioned, so the part files follow each other in order) and read back.
    Punctuation-rule words hold no white space, so the report is lossless; the
    count comes first because readers strip a byte-order mark that starts a file.
    """
    counts = _counts(spark, data_dir, "punct")
    out = inputs.out_folder(spark, out_dir, "word_count_ranked")
    write_tsv(sort_by_count(counts, "n", "word"), out, ["n", "word"])
    return read_tsv(spark, out, "n bigint, word string").select("word", "n")


def word_top10_whitespace(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """Top ``k`` white-space words (punctuation kept); ties by word descending.

    Also written as tab-separated ``n, word`` lines.
    """
    order = [F.col("n").desc(), F.col("word").desc()]
    top = top_k(_counts(spark, data_dir, "whitespace"), k, *order).select("n", "word")
    out = inputs.out_folder(spark, out_dir, "word_top10_whitespace")
    write_tsv(top, out, ["n", "word"], order=order, single_file=True)
    return read_tsv(spark, out, "n bigint, word string")


def word_top10_regex(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` runs of ASCII word characters and apostrophes; ties by word ascending."""
    return top_k(_counts(spark, data_dir, "word"), k, F.col("n").desc(), F.col("word").asc()).select("word", "n")


def word_top10_alpha(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` letters-only words, the empty word included; ties by word descending."""
    return top_k(_counts(spark, data_dir, "alpha"), k, F.col("n").desc(), F.col("word").desc()).select("n", "word")


def word_top20_cased(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 20) -> DataFrame:
    """Top ``k`` delimiter-split words with case kept; written as TSV, replacing the folder."""
    order = [F.col("n").desc(), F.col("word").asc()]
    top = top_k(_counts(spark, data_dir, "delims", lowercase=False), k, *order).select("word", "n")
    out = inputs.out_folder(spark, out_dir, "word_top20_cased")
    write_tsv(top, out, ["word", "n"], order=order, single_file=True)
    # Words may hold tabs, counts don't: the last tab of a line parts them.
    lines = read_text_lines(spark, out)
    return lines.select(F.regexp_extract("line", r"(?s)(.*)\t", 1).alias("word"), F.substring_index("line", "\t", -1).cast("bigint").alias("n"))


def word_top20_folded(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top ``k`` delimiter-split words after lowercasing; ties by word ascending."""
    return top_k(_counts(spark, data_dir, "delims"), k, F.col("n").desc(), F.col("word").asc()).select("word", "n")


def word_top20_h_prefix(spark: SparkSession, data_dir: str, k: int = 20, prefix: str = "h") -> DataFrame:
    """Top ``k`` lowercased delimiter-split words starting with ``prefix``.

    The prefix test is on the grouping key, so Spark applies it before the
    aggregation; counts are still over the whole corpus.
    """
    counts = _counts(spark, data_dir, "delims").filter(F.col("word").startswith(prefix))
    return top_k(counts, k, F.col("n").desc(), F.col("word").asc()).select("word", "n")


def word_top40_alnum(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 40) -> DataFrame:
    """Top ``k`` words after keeping only ASCII letters, digits and spaces; one TSV file."""
    order = [F.col("n").desc(), F.col("word").asc()]
    top = top_k(_counts(spark, data_dir, "alnum"), k, *order).select("word", "n")
    out = inputs.out_folder(spark, out_dir, "word_top40_alnum")
    write_tsv(top, out, ["word", "n"], order=order, single_file=True)
    return read_tsv(spark, out, "word string, n bigint")


def merge_partial_counts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Merge ``word<TAB>count`` lines from earlier runs; the ``k`` largest totals.

    Each line is trimmed, split at its first tab, and lines whose count is not
    an integer are skipped.  Ties by word descending.
    """
    shards = read_table(spark, data_dir, "count_shards")
    trimmed = F.btrim(F.col("line"), F.lit(" \t\n\u000b\f\r"))
    parts = F.split(trimmed, "\t", 2)
    pairs = shards.select(F.get(parts, 0).alias("word"), F.get(parts, 1).alias("count")).filter(
        F.col("count").isNotNull()
    )
    merged = merge_counts(pairs, "word", "count")
    return top_k(merged, k, F.col("n").desc(), F.col("word").desc()).select("n", "word")


def word_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word-character word: number of books it occurs in, and total occurrences."""
    return document_frequency(prose_lines(spark, data_dir), "word", "book")


def book_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that best set each book apart from the rest of the corpus."""
    return keywords(prose_lines(spark, data_dir), "word", "book", k)


def word_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The books and lines where every word stands, written as a search index.

    Files hold neighbouring words, in order, so a filter on ``word`` skips all
    parts of the index (Parquet, in ``out_dir``) whose range doesn't reach it.
    """
    index = postings(prose_lines(spark, data_dir), "word", "book")
    out = inputs.out_folder(spark, out_dir, "word_index")
    index.repartitionByRange("word", "book").sortWithinPartitions("word", "book").write.mode("overwrite").parquet(out)
    return spark.read.schema(index.schema).parquet(out)


def approx_top_words(
    spark: SparkSession, data_dir: str, support: float = 0.001, error: float = 0.0005, work_dir: str | None = None
) -> DataFrame:
    """Approximate heavy-hitter words (punctuation rule) with bounded overestimate.

    Every word above ``support`` of all tokens is returned, none below
    ``support - error``, each count at most ``error`` of all tokens too high.
    The summaries are kept in ``work_dir`` (default: a fresh folder in the
    shared checkpoint folder).
    """
    work = inputs.out_folder(spark, work_dir, "approx_top_words")
    return heavy_hitters(prose_lines(spark, data_dir), "punct", support, error, work)
