"""How quality filters interact: what each one removes, in every order and on average.

A document fails some set of filters.  Counting documents by that set is enough
to know how many any coalition of filters removes, and the counts are small
whatever the size of the collection.  The potential of a coalition is what it
removes plus the potentials of the coalitions with one filter less, divided by
its number of filters (Hart and Mas-Colell).  The Shapley value of a filter is
then the potential of all filters minus that of all others, and the difference
between two coalitions is what a filter removes at one step of one order.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.sources.lines import read_table

#: Takes a text and its words and tells whether the document fails.
Condition = Callable[[Column, Column], Column]

CONDITIONS: dict[str, Condition] = {
    "A": lambda text, words: F.size(words) < 100,
    "B": lambda text, words: 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
    "C": lambda text, words: 100 * (F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))) > 10 * F.length(text),
    "D": lambda text, words: text.rlike(r"[#$%&*|]"),
}
REPEATED = "E"


def _bits(filters: str, letter: Column) -> Column:
    """The bit that stands for a filter in a set of filters."""
    return F.call_function("shiftleft", F.lit(1), F.instr(F.lit(filters), letter) - 1)


def failed_sets(docs: DataFrame, labels: DataFrame, conditions: dict[str, Condition], id_col: str, text_col: str, part_col: str) -> DataFrame:
    """``part, failed, n, good, toxic``: documents by the set of filters they fail.

    The last bit stands for texts that a document of smaller id already has.
    Equal texts are counted per part and label before they meet, so a text
    that a third of all documents share takes a few rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text.alias("text"))
    split = split.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    failed = sum((F.when(fails(F.col("text"), F.col("words")), 1 << i).otherwise(0) for i, fails in enumerate(conditions.values())), F.lit(0))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    yes = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    single = split.select("id", "part", F.md5("text").alias("same"), failed.alias("failed")).join(marks, "id", "left").select("id", "part", "same", "failed", *yes)

    kind = ["same", "part", "failed", "good", "toxic"]
    known = F.col("id").isNotNull()
    per_text = single.groupBy("id", *kind).agg(F.count("*").alias("n")).groupBy(kind).agg(
        F.sum("n").alias("n"), F.min(F.when(known, F.struct("id", "n"))).alias("first"), F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("unknown")
    )
    least = F.min("first.id").over(Window.partitionBy("same"))
    new = F.col("unknown") + F.when(F.col("first.id") == F.col("least"), F.col("first.n")).otherwise(0)
    both = F.array(
        F.struct(F.col("failed").alias("failed"), F.col("new").alias("n")),
        F.struct((F.col("failed") + (1 << len(conditions))).alias("failed"), (F.col("n") - F.col("new")).alias("n")),
    )
    sets = per_text.withColumn("least", least).withColumn("new", new).select("part", "good", "toxic", F.inline(both))
    return sets.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"), F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic")
    )


def interactions(sets: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of the filters and step, from documents counted by ``failed_sets``.

    Returns ``part, filter_order, step``, the documents ``kept`` after the
    step, ``removed`` by it, ``redundant`` (they fail its filter but were gone
    before), ``unique_fails`` (no other filter removes them), ``good_lost`` and
    ``toxic_lost`` of those removed, and ``shapley``: what the filter removes,
    summed over all orders.  Meant for up to six filters, as the rows grow with
    the number of orders.
    """
    everyone = 2 ** len(filters) - 1
    orders = factorial(len(filters))
    hit = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    removed = [F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(c) for c in ("n", "good", "toxic")]
    coalitions = sets.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(everyone)))).groupBy("part", "coalition").agg(F.sum("n").alias("all"), *removed)
    games = coalitions.groupBy("part").agg(F.max("all").alias("all"), F.array_sort(F.collect_list(F.struct("coalition", "n", "good", "toxic"))).alias("game"))

    def lost(coalition: Column, what: str = "n") -> Column:
        return F.get("game", coalition)[what]

    def with_next(potentials: Column, coalition: Column) -> Column:
        """Smaller coalitions have smaller numbers, so their potentials are there already."""
        less = [F.when(coalition.bitwiseAND(F.lit(1 << i)) != 0, F.get(potentials, coalition.bitwiseXOR(F.lit(1 << i)))).otherwise(0) for i in range(len(filters))]
        return F.concat(potentials, F.array(F.call_function("div", sum(less, orders * lost(coalition)), F.bit_count(coalition).cast("long"))))

    # Times the number of orders, every potential is a whole number.
    potentials = F.aggregate(F.sequence(F.lit(1), F.lit(everyone)), F.array(F.lit(0).cast("long")), with_next)
    letters = F.split("filter_order", "")
    steps = (
        games.withColumn("potentials", potentials)
        .withColumn("filter_order", F.explode(F.lit(["".join(x) for x in permutations(filters)])))
        .select("*", F.posexplode(letters).alias("step", "filter"))
        .withColumn("own", _bits(filters, F.col("filter")))
        .withColumn("before", F.aggregate(F.slice(letters, F.lit(1), F.col("step")), F.lit(0), lambda all_, x: all_ + _bits(filters, x)))
        .withColumn("after", F.col("before") + F.col("own"))
        .withColumn("others", everyone - F.col("own"))
    )

    def step_lost(what: str) -> Column:
        return lost(F.col("after"), what) - lost(F.col("before"), what)

    return steps.select(
        "part", "filter_order", (F.col("step") + 1).alias("step"), (F.col("all") - lost(F.col("after"))).alias("kept"), step_lost("n").alias("removed"),
        (lost(F.col("own")) - step_lost("n")).alias("redundant"), (lost(F.lit(everyone)) - lost(F.col("others"))).alias("unique_fails"),
        step_lost("good").alias("good_lost"), step_lost("toxic").alias("toxic_lost"),
        (F.get("potentials", F.lit(everyone)) - F.get("potentials", F.col("others"))).alias("shapley"),
    )


def audit_filters(
    docs: DataFrame, labels: DataFrame, conditions: dict[str, Condition] = CONDITIONS, repeated: str = REPEATED,
    id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang",
) -> DataFrame:
    """How the filters in ``conditions``, and one for repeated texts, interact in each part of ``docs``.

    Filters have one letter each; see ``interactions`` for the columns.
    ``labels`` holds ``quality`` and ``toxic`` (1 for yes) by document id; a
    document without labels is neither good nor toxic, and one labelled twice
    is what either label says.  NULL texts count as empty, NULL parts as part
    ``''``.  Rows that share the smallest id of a text, and rows without an
    id, do not repeat it; the latter have no labels.  An empty table gives no rows.
    """
    return interactions(failed_sets(docs, labels, conditions, id_col, text_col, part_col), "".join(conditions) + repeated)


def language_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions of five text filters per language of the documents.

    A: under 100 words; B: under 80 % of the words are different; C: over 10 %
    capital letters; D: markup characters; E: an earlier document has the text.
    """
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
