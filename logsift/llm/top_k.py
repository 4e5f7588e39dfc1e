"""Exact nearest vectors by inner product through an impact-ordered index.

Vectors are rounded to integers and indexed by the binary digits of their
components.  A digit worth twice as much adds twice as much to a score, so the
digits are read from the highest impact down, for many queries at once.  What a
vector has gathered bounds its score from below, and the digits not yet read
bound what it can still gain.  A query stops once these bounds prove that few
vectors can be among its best k, and those are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.llm.texts import stored
from logsift.sources.lines import read_table


class ImpactIndex:
    """Binary digits of one block of integer vectors, in layers of falling impact."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        above = (vectors - vectors.min(0)).astype(np.int64)
        digits = int(above.max()).bit_length()
        # Sums in single precision are exact up to 24 digits, and twice as fast.
        most = float(above.max()) * np.abs(vectors).max() * vectors.shape[1]
        self.kind = np.float32 if most < 2**24 else np.float64
        self.layers, read = [], np.zeros_like(above)
        for unread in range(digits // 3, -1, -1):
            now = above >> unread << unread
            self.layers.append((np.ascontiguousarray((now - read).T, self.kind), 2**unread - 1))
            read = now

    def possible(self, queries: np.ndarray, k: int, few: int) -> tuple[list[np.ndarray], np.ndarray]:
        """For each query, the vectors that can be among its best ``k``, ties included, and the layers read.

        The vectors are a proven superset, and at most ``few`` unless all layers were read.
        """
        chosen, layers = [np.arange(0)] * len(queries), np.zeros(len(queries), int)
        active, gathered = np.arange(len(queries)), np.zeros((len(queries), len(self.vectors)), self.kind)
        for digits, unread in self.layers:
            gathered += queries[active].astype(self.kind) @ digits
            layers[active] += 1
            # What is not read yet changes the difference of two scores by this much at most.
            slack = np.abs(queries[active]).sum(1) * unread
            bound = np.partition(gathered, gathered.shape[1] - k, 1)[:, gathered.shape[1] - k] - slack
            possible = gathered >= bound[:, None]
            done = (possible.sum(1) <= few) | (unread == 0)
            for i in np.flatnonzero(done):
                chosen[active[i]] = np.flatnonzero(possible[i])
            active, gathered = active[~done], gathered[~done]
            if not len(active):
                break
        return chosen, layers

    def search(self, ids: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, few: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each query's id with ids and exact scores of the best ``k`` vectors other than its own; ties go to smaller ids."""
        for query_id, query, chosen in zip(query_ids, queries, self.possible(queries, min(k + 1, len(ids)), few)[0]):
            chosen = chosen[ids[chosen] != query_id]
            scores = self.vectors[chosen] @ query
            best = np.lexsort((ids[chosen], -scores))[:k]
            yield query_id, ids[chosen][best], scores[best]


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, block: int = 16_384, queries: int = 4_096) -> DataFrame:
    """The ``k`` highest inner products of every query with all other vectors.

    ``vectors`` has ``id`` (long) and ``vector`` (array of whole numbers, no
    NULLs).  Blocks of about ``block`` vectors meet blocks of about
    ``queries`` queries, one pair of blocks to a task, and the best of every
    pair are merged.  Returns ``query_id, rank, id, score``; ties go to the
    smaller id, and a query with fewer others gets them all.  Vectors of
    another length than the query's do not match it.  Rows that repeat an id are
    vectors of their own, but none is a neighbour of its own id.  An empty
    table gives no rows.
    """
    table = stored(vectors.withColumn("query", is_query).withColumn("dims", F.size("vector")), "vectors")
    total = table.agg(F.count("*").alias("all"), F.coalesce(F.sum(F.col("query").cast("long")), F.lit(0)).alias("queries")).first()
    across, down = -(-total["all"] // block) or 1, -(-total["queries"] // queries) or 1
    place = F.xxhash64("id", F.lit(1))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    columns = ("dims", "across", "down", "id", "vector")
    stock = table.withColumn("across", F.pmod(place, F.lit(across)).cast("int")).withColumn("down", every(down)).select(*columns)
    asked = table.filter("query").withColumn("down", F.pmod(place, F.lit(down)).cast("int")).withColumn("across", every(across)).select(*columns)

    def meet(stock: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(stock) and len(asked):
            ids = stock["id"].to_numpy()
            index = ImpactIndex(np.stack(stock["vector"].to_numpy()).astype(np.float64))
            query_ids, queries = asked["id"].to_numpy(), np.stack(asked["vector"].to_numpy()).astype(np.float64)
            for at in range(0, len(queries), 256):  # bounds the sums held at once
                for query_id, found, scores in index.search(ids, query_ids[at : at + 256], queries[at : at + 256], k, max(4 * k, len(ids) // 4)):
                    out.append(pd.DataFrame({"query_id": query_id, "id": found, "score": scores.astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype=np.int64)

    cell = ["dims", "across", "down"]
    best = stock.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInPandas(meet, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every embedding whose id is divisible by 20.

    Components become floor(64 x).  Vectors that are NULL or hold a NULL or
    non-finite component take no part.  Columns: ``query_id``, ``rank``,
    ``vec_id``, ``score``.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = embeddings.filter(F.forall("embedding", finite) & F.col("vec_id").isNotNull() & (F.size("embedding") > 0))
    vectors = whole.select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    found = nearest(vectors, F.col("id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
