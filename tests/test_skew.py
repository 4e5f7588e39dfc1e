"""A hot address in a join that keeps every hit is split, and no row is lost."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import functions as F

from logsift.operators import geo


@contextmanager
def conf(spark, **settings):
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_address_is_split_in_sort_merge_join(spark):
    # Made-up hits: one address sends most of them.
    hot = spark.range(60000).select(F.lit("10.0.0.127").alias("ip"), F.concat(F.lit("/p"), F.col("id").cast("string")).alias("url"))
    cold = spark.range(6000).select(F.concat(F.lit("10.1."), (F.col("id") % 200).cast("string"), F.lit(".1")).alias("ip"), F.lit("/q").alias("url"))
    hits = hot.unionByName(cold).repartition(8)
    lookup = spark.range(200).select(F.concat(F.lit("10.1."), F.col("id").cast("string"), F.lit(".1")).alias("ip"), F.lit("A").alias("country"))
    lookup = lookup.unionByName(spark.createDataFrame([("10.0.0.127", "B")], "ip string, country string"))
    lookup = lookup.groupBy("ip").agg(F.max("country").alias("country"))  # ends like the cleaned lookup
    with conf(
        spark,
        **{
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        joined = geo.geolocate(hits, lookup)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        rows = joined.collect()
        final = joined._jdf.queryExecution().executedPlan().toString()
    counts = {}
    for r in rows:
        counts[r.country] = counts.get(r.country, 0) + 1
    assert counts == {"B": 60000, "A": 6000}
    assert "SortMergeJoin" in plan
    assert "isSkewJoin=true" in final or "skew=true" in final.lower()
