"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.texts import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for edges ``a, b``; the component is its smallest node.

    Every round gives each node the smallest component among its neighbours
    and then that component's own component, so the longest path shrinks by
    about half or more.  Rounds are stored, which keeps plans short and lets
    a lost executor's work be read again.
    """
    edges = edges.select("a", "b").filter("a <> b")
    links = stored(edges.union(edges.select("b", "a")).distinct(), "links")
    found = stored(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("component")), "components")
    while True:
        near = links.join(found, links.b == found.node).groupBy("a").agg(F.min("component").alias("near"))
        closer = found.join(near, found.node == near.a).select("node", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        jump = found.select(F.col("node").alias("via"), F.col("component").alias("far"))
        latest = closer.join(jump, F.struct("next") == F.struct("via")).select("node", "old", F.least("next", "far").alias("component"))
        latest = stored(latest, "components")
        if latest.filter("component <> old").isEmpty():
            return latest.select("node", "component")
        found = latest.select("node", "component")
