"""Named intermediate tables that later SQL can query."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def stage(df: DataFrame, name: str, cache: bool = False) -> DataFrame:
    """Register ``df`` as the temporary view ``name``, replacing any earlier one.

    With ``cache`` the rows are persisted (memory, spilling to disk) because
    several later statements read them; lost blocks are recomputed from the
    lineage.  Returns the view as a DataFrame.
    """
    if cache:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
