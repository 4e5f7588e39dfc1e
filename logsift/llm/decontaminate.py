"""Find benchmark passages in training documents through a positional index.

The words of every document are stored in order.  For each window of a
benchmark item the rarest of its words in the whole corpus is looked up in an
inverted list of positions; shifting a position by the word's place in the
window gives the only place where the window can start, and only there are
the remaining words compared.  The comparison returns exact phrases and,
where asked for, windows whose words all lie close together in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.llm.texts import document_key, free_name, stored, words
from logsift.sources.lines import read_table


def windows(items: DataFrame, item_col: str, text_col: str, size: int) -> DataFrame:
    """``item, tokens``: every run of ``size`` words; a shorter item is one window, one without words has none."""
    tokens = F.col("tokens")
    starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - size + 1, F.lit(1)))
    return (
        items.select(F.col(item_col).cast("string").alias("item"), words(F.col(text_col)).alias("tokens"))
        .filter(F.size("tokens") > 0)
        .select("item", F.explode(F.transform(starts, lambda i: F.slice(tokens, i, size))).alias("tokens"))
        .distinct()
    )


def word_index(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc, tokens``: the words of every document in order, stored."""
    index = docs.select(document_key(id_col, text_col).alias("doc"), words(F.col(text_col)).alias("tokens"))
    return stored(index, "word-index")


def find_windows(docs: DataFrame, index: DataFrame, wanted: DataFrame, id_col: str = "doc_id", text_col: str = "text", slack: int = 0) -> DataFrame:
    """Where the windows occur in ``docs``, whose ``word_index`` is given: ``doc, start`` (word number from 1), ``length, item, exact``.

    With ``slack`` above 0, places that hold all words of a window in any
    order, with up to that many more words on either side of where the rarest
    one puts the window, are returned with ``exact`` false.
    """
    wanted = stored(wanted.withColumn("window", F.xxhash64("item", "tokens")), "windows")
    terms = wanted.select("window", F.posexplode("tokens").alias("offset", "term"))
    vocabulary = stored(terms.select("term").distinct(), "terms")
    counts = index.select(F.explode("tokens").alias("term")).join(vocabulary, "term", "left_semi").groupBy("term").count()
    rarest = terms.join(counts, "term", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "term", "offset")).alias("rarest")
    )
    anchors = stored(rarest.filter("rarest.count > 0").select("window", "rarest.term", "rarest.offset"), "anchors")
    places = (
        index.select("doc", F.posexplode("tokens").alias("position", "term"))
        .join(anchors, "term")
        .select("doc", "window", (F.col("position") - F.col("offset") + 1).alias("start"))
        .filter(F.col("start") > 1 - F.lit(max(slack, 1)))
        .distinct()
    )
    places = places.join(wanted, "window").groupBy("doc").agg(F.collect_list(F.struct("start", "item", F.col("tokens").alias("window"))).alias("places"))
    # Texts are smaller to move than their words, and only those with a possible place are split again.
    texts = docs.select(document_key(id_col, text_col).alias("doc"), F.col(text_col).alias("text")).join(stored(places, "places"), "doc")
    candidates = texts.select("doc", "places", words(F.col("text")).alias("tokens")).select("doc", "tokens", F.inline("places"))
    length = F.size("window")

    def around(margin: int) -> Column:
        first = F.greatest(F.col("start") - margin, F.lit(1))
        return F.slice("tokens", first, F.col("start") + length + margin - first)

    exact = F.when(F.col("start") < 1, False).otherwise(around(0) == F.col("window"))
    near = F.size(F.array_except("window", around(slack))) == 0 if slack else F.lit(False)
    return (
        candidates.withColumn("exact", exact).filter(F.col("exact") | near)
        .select("doc", "start", length.alias("length"), "item", "exact").distinct()
    )


def contamination(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", size: int = 13,
) -> DataFrame:
    """How much of every document is benchmark text.

    Returns one row per distinct (id, text): ``doc`` (see ``document_key``),
    ``n_words``, ``n_hit`` (words inside any window that occurs), ``items``
    (ids of items with such windows, sorted as strings) and ``contaminated``:
    at least one word and one in twenty is hit.  NULL and empty texts have no
    words; items without an id count in ``n_hit`` only.
    """
    index = word_index(docs, id_col, text_col)
    found = find_windows(docs, index, windows(items, item_col, item_text_col, size), id_col, text_col)
    # Windows overlap: each adds only the words beyond the furthest one before it.
    before = Window.partitionBy("doc").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    spans = found.withColumn("end", end).withColumn("covered", F.coalesce(F.max("end").over(before), F.lit(0)))
    hits = spans.groupBy("doc").agg(
        F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "covered"))).alias("n_hit"),
        F.array_sort(F.collect_set("item")).alias("items"),
    )
    hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (
        index.select("doc", F.size("tokens").cast("long").alias("n_words")).distinct().join(hits, "doc", "left")
        .select("doc", "n_words", hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
    )


def remove_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the contaminated ones; other columns pass through."""
    key = free_name(docs, "doc")
    # Written first, so that Spark sees how short the list is and need not shuffle all texts to leave it out.
    bad = stored(contamination(docs, items, id_col, text_col).filter("contaminated").select(F.col("doc").alias(key)), "contaminated")
    return docs.withColumn(key, document_key(id_col, text_col)).join(bad, key, "left_anti").drop(key)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of 13 words or more in every document.

    Columns: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``
    (of the comma-joined item ids) and ``contaminated``.
    """
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        F.col("doc.id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
