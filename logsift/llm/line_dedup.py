"""Remove passages that repeat earlier ones, line by line.

Winnowing: from every stretch of lines that holds ``min_words`` words the line
with the smallest hash is kept as a fingerprint.  The choice depends on those
lines alone, so any run of ``min_words`` words that occurs twice leaves the
same fingerprint in both places.  Around fingerprints that occur at several
positions the match is extended both ways: the shortest runs of ``min_words``
words that start or end at each line are looked up by content, and together
they cover the whole repeated passage.  Its first occurrence (by document id,
then line) stays, later ones are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.llm.texts import document_key, free_name, stored
from logsift.sources.lines import read_table


def _measured_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc, line, hash, words`` of every line that has a word."""
    content = F.btrim("content", F.lit(" \t\n\v\f\r"))
    return (
        docs.select(document_key(id_col, text_col).alias("doc"), F.posexplode(F.split(F.col(text_col), "\n")).alias("line", "content"))
        .filter(content.rlike(r"\S"))
        .select("doc", "line", F.xxhash64(content).alias("hash"), F.size(F.split(content, r"\s+")).alias("words"))
        .dropDuplicates(["doc", "line"])
    )


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """The lines to delete: ``doc`` (see ``document_key``) and ``lines``, their numbers from 0."""
    so_far = Window.partitionBy("doc").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    lines = stored(_measured_lines(docs, id_col, text_col), "lines")
    placed = lines.withColumn("end", F.sum("words").over(so_far)).withColumn("start", F.col("end") - F.col("words"))

    # Lines from here on until min_words words are reached, and the same backwards.
    ahead = Window.partitionBy("doc").orderBy("start").rangeBetween(0, min_words - 1)
    behind = Window.partitionBy("doc").orderBy("end").rangeBetween(1 - min_words, 0)
    fingerprints = (
        placed.withColumn("reach", F.max("end").over(ahead))
        .withColumn("least", F.min(F.struct("hash", "line")).over(ahead))
        .filter(F.col("reach") - F.col("start") >= min_words)
        .select("doc", "least.hash", "least.line")
        .dropDuplicates(["doc", "hash", "line"])
    )
    fingerprints = stored(fingerprints, "fingerprints")
    repeated = fingerprints.groupBy("hash").count().filter("count > 1").select(F.struct("hash").alias("same"))
    matched = fingerprints.join(repeated, F.struct("hash") == F.col("same"), "left_semi").select("doc").distinct()

    extended = (
        placed.join(matched, "doc", "left_semi")
        .select(
            "doc",
            F.struct(
                F.xxhash64(F.collect_list("hash").over(ahead)).alias("run"), F.col("line").alias("first"), F.max("line").over(ahead).alias("last"),
                (F.max("end").over(ahead) - F.col("start")).alias("size"),
            ).alias("forward"),
            F.struct(
                F.xxhash64(F.collect_list("hash").over(behind)).alias("run"), F.min("line").over(behind).alias("first"), F.col("line").alias("last"),
                (F.col("end") - F.min("start").over(behind)).alias("size"),
            ).alias("backward"),
        )
        .select("doc", F.inline(F.array("forward", "backward")))
        .filter(F.col("size") >= min_words)
        .withColumn("at", F.struct("doc", "first"))
    )
    extended = stored(extended, "runs")
    origin = extended.groupBy("run").agg(F.min("at").alias("origin"), F.max("at").alias("final")).filter("origin < final")
    origin = origin.select(F.struct("run").alias("same"), "origin")
    later = extended.join(origin, F.struct("run") == F.col("same")).filter("at > origin")
    return (
        later.select("doc", F.explode(F.sequence("first", "last")).alias("line"))
        .groupBy("doc").agg(F.collect_set("line").alias("lines"))
    )


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50, removed: str = "n_removed") -> DataFrame:
    """``docs`` with later repeats deleted from the text, and their number of lines in column ``removed``.

    Every row stays; a text made of repeats only becomes empty.  NULL and
    empty texts, and runs of fewer than ``min_words`` words, are left alone.
    White space at either end of a line, a carriage return included, does not
    count.  Rows that repeat both id and
    text are one document and keep the same lines.  Other columns pass through.
    """
    key, found = free_name(docs, "doc"), free_name(docs, "repeats")
    repeats = repeated_lines(docs, id_col, text_col, min_words).select(F.col("doc").alias(key), F.col("lines").alias(found))
    kept = F.filter(F.split(F.col(text_col), "\n"), lambda _, i: ~F.array_contains(F.col(found), i))
    return (
        docs.withColumn(key, document_key(id_col, text_col))
        .join(repeats, key, "left")
        .withColumn(text_col, F.when(F.col(found).isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")))
        .withColumn(removed, F.coalesce(F.size(found), F.lit(0)))
        .drop(key, found)
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages of 50 words or more that an earlier place already has.

    Columns: ``doc_id``, ``text``, ``n_removed`` (lines deleted).
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
