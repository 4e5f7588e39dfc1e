"""Counting, ranking and set operators used by every report.

All aggregations are ``groupBy`` / ``agg`` so Spark runs them as a partial
(map-side) and a final aggregation: a key that holds a third of the rows is
combined inside each task before the shuffle and never lands whole on one
worker.  Top-k is ``orderBy().limit(k)``, which Spark plans as
``TakeOrderedAndProject`` (a bounded heap per task, then a merge of k rows per
task) rather than a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def count_by(df: DataFrame, *keys: ColumnOrName, name: str = "n", having: Column | None = None) -> DataFrame:
    """Rows per key; NULL is a group of its own.  ``having`` filters groups."""
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return out.filter(having) if having is not None else out


def count_by_period(df: DataFrame, ts: ColumnOrName, grain: str, name: str = "n") -> DataFrame:
    """Rows per calendar day (``day``, a DATE) or month (``month``, ``yyyy-MM``).

    ``ts`` may be a DATE or a TIMESTAMP_NTZ wall clock; empty periods are not
    emitted.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    if grain == "day":
        key = c.cast("date").alias("day")
    elif grain == "month":
        key = F.date_format(c, "yyyy-MM").alias("month")
    else:
        raise ValueError("grain must be 'day' or 'month'")
    return count_by(df, key, name=name)


def split_totals(df: DataFrame, keys: Sequence[ColumnOrName], flag: str, measure: str, prefix: str = "") -> DataFrame:
    """In one pass: count and sum of ``measure`` for all, flagged and other rows.

    A NULL flag counts with the other rows.  ``bytes`` ignores NULL measures
    (NULL when all are NULL); the flagged and other sums treat them as 0.
    Sums use ``try_sum``: for non-negative measures such as sizes a total
    beyond BIGINT is NULL rather than an error that stops the job.
    """
    f = F.coalesce(F.col(flag), F.lit(False))
    m = F.coalesce(F.col(measure), F.lit(0))
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(f).alias(f"{prefix}bot_hits"),
        F.count_if(~f).alias(f"{prefix}nonbot_hits"),
        F.try_sum(measure).alias("bytes"),
        F.try_sum(F.when(f, m).otherwise(F.lit(0))).alias(f"{prefix}bot_bytes"),
        F.try_sum(F.when(f, F.lit(0)).otherwise(m)).alias(f"{prefix}nonbot_bytes"),
    )


def total(df: DataFrame, name: str = "n") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct combinations of ``cols`` (NULL is a value)."""
    return df.select(*cols).distinct()


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows under ``order``: a global, bounded top-k.

    The full order, tie-break included, must be given here: Spark drops any
    earlier sort below a top-k.
    """
    return df.orderBy(*order).limit(k)


def first_k(df: DataFrame, k: int, *order: ColumnOrName) -> DataFrame:
    """The ``k`` smallest rows by a composite ascending key, duplicates kept."""
    return df.orderBy(*[F.col(c).asc() if isinstance(c, str) else c for c in order]).limit(k)


def sort_by_key(df: DataFrame, *keys: str, bounded: bool = False) -> DataFrame:
    """Total ascending order by the given keys.

    By default a range-partitioned sort, which scales with the data.  With
    ``bounded=True``, for results bounded by the calendar or by k, the rows
    are gathered into one partition and sorted there, which saves the
    sampling pass of a range partitioning.
    """
    order = [F.col(k).asc() for k in keys]
    if bounded:
        return df.repartition(1).sortWithinPartitions(*order)
    return df.orderBy(*order)


def sort_by_count(df: DataFrame, count: str, key: str) -> DataFrame:
    """Whole frequency table by descending count, then ascending key."""
    return df.orderBy(F.col(count).desc(), F.col(key).asc())


def sample_rows(df: DataFrame, k: int, *order: ColumnOrName) -> DataFrame:
    """``k`` repeatable sample rows: the first ``k`` under ``order``, not distinct."""
    return first_k(df, k, *order)


def merge_counts(df: DataFrame, key: str, count: str, name: str = "n") -> DataFrame:
    """Sum already-counted rows per key, skipping counts that are not integers.

    ``count`` is text: an optionally signed decimal integer, surrounding white
    space allowed, within BIGINT.  Anything else ("7.5", "x", "") is skipped.
    Totals are summed exactly (as DECIMAL(38,0)), so the result does not
    depend on the order of partial sums; a total outside the BIGINT range is
    NULL instead of failing the job.
    """
    c = F.btrim(F.col(count), F.lit(" \t\n\u000b\f\r"))
    n = F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("bigint"))
    return (
        df.select(F.col(key), n.alias("_n"))
        .filter(F.col("_n").isNotNull())
        .groupBy(key)
        .agg(F.sum(F.col("_n").cast("decimal(38,0)")).try_cast("bigint").alias(name))
    )
