"""Result tables kept current by streaming jobs.

Totals are held in the stream's state store (checkpointed), and every
micro-batch writes the totals it changed into its own ``batch_id=N`` folder.
A replayed batch after a restart rewrites the same folder, so the write is
idempotent.  Readers take, per key, the row of the latest batch: that is the
upsert, resolved when the table is read.

``compact`` writes a snapshot of the current rows tagged with the last batch
it covers; readers given the snapshot read only the batch folders after it
(``batch_id`` is a partition column, so older folders are pruned), which
keeps reads bounded however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_upsert(result_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing a batch's changed rows under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result_dir}/batch_id={batch_id}")

    return write


def latest_rows(
    spark: SparkSession,
    result_dir: str,
    keys: Sequence[str],
    values: Sequence[str],
    snapshot_dir: str | None = None,
    until: int | None = None,
) -> DataFrame:
    """The current table: for every key, the values written by its latest batch.

    NULL keys are ordinary keys here (a NULL month is a real group).  With a
    ``snapshot_dir`` made by :func:`compact`, only later batches are read; ``until`` leaves out
    batches after that one.
    """
    written = spark.read.parquet(result_dir).select(*keys, *values, "batch_id")
    if until is not None:
        written = written.filter(F.col("batch_id") <= until)
    if snapshot_dir:
        snapshot = spark.read.parquet(snapshot_dir).select(*keys, *values, "batch_id")
        covered = snapshot.agg(F.max("batch_id")).scalar()
        written = snapshot.unionByName(written.filter(F.col("batch_id") > F.coalesce(covered, F.lit(-1))))
    latest = written.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def compact(
    spark: SparkSession,
    result_dir: str,
    keys: Sequence[str],
    values: Sequence[str],
    snapshot_dir: str,
    previous_snapshot: str | None = None,
) -> None:
    """Write the current rows, tagged with the last batch they cover, to ``snapshot_dir``.

    ``previous_snapshot`` continues from an earlier snapshot so only the
    batches after it are read.  Nothing is deleted: ``snapshot_dir`` should be
    a new folder for each compaction.
    """
    # The last batch is fixed first: one that lands meanwhile is left to the next snapshot.
    last = spark.read.parquet(result_dir).agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
    current = latest_rows(spark, result_dir, keys, values, previous_snapshot, until=last)
    current.withColumn("batch_id", F.lit(last)).write.mode("overwrite").parquet(snapshot_dir)
