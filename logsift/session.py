"""Session helpers: where jobs write their outputs.

Reports that write files need a folder every executor can reach.  On a
cluster that is the shared folder named by ``spark.checkpoint.dir``; the
helpers below read it from the session and never fall back to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder configured for checkpoints.

    Looks at the ``spark.checkpoint.dir`` setting first, then at the
    SparkContext's checkpoint folder.  Raises when neither is set, because
    writing job outputs to a node-local folder would lose them when an
    executor goes away.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of the job ``name`` under the shared root."""
    return f"{shared_root(spark)}/logsift/{name}-{uuid.uuid4().hex[:12]}"

