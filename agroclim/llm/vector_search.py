"""Exact top-k search by inner product over KD-trees, one per shard of the vectors.

A tree splits its shard at the median of the widest dimension and keeps a tight
bounding box per node.  A query visits nodes in the order of the highest score
their box allows, and stops when that is below its kth score so far.  Each query
first searches its own shard; the kth score found there goes along to all other
shards, so they can stop early.  Queries and shards meet in blocks of bounded size.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from agroclim.llm.tables import stored
from agroclim.sources.tables import read_table

NEIGHBOURS = 20
SHARD_ROWS = 1 << 13
QUERY_BLOCK_ROWS = 1 << 12
LEAF_ROWS = 256
# Components become whole numbers, so that scores are exact.
COMPONENT_SCALE = 64
QUERY_STEP = 20
_LOWEST = np.iinfo(np.int64).min
# Whole numbers up to this are exact as doubles, which multiply much faster.
_EXACT_DOUBLE = float(1 << 53)


class Tree:
    """KD-tree over the rows of ``vectors``: median splits and tight bounding boxes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.arange(len(ids))
        self.spans, self.children, low, high = [(0, len(ids))], [], [], []
        for start, end in self.spans:  # grows while it is read
            rows = vectors[order[start:end]]
            low.append(rows.min(axis=0))
            high.append(rows.max(axis=0))
            if end - start <= LEAF_ROWS:
                self.children.append(None)
                continue
            middle = (start + end) // 2
            widest = np.argmax(high[-1] - low[-1])
            order[start:end] = order[start:end][np.argpartition(rows[:, widest], middle - start)]
            self.children.append((len(self.spans), len(self.spans) + 1))
            self.spans += [(start, middle), (middle, end)]
        self.low, self.high = np.array(low), np.array(high)
        self.ids, self.vectors = ids[order], vectors[order]
        self.shared_ids = len(np.unique(ids)) < len(ids)

    def search(self, own: int, query: np.ndarray, bounds: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``k`` ids other than ``own``, each with its highest score, of those that score at least ``floor``."""
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        heap = [(-bounds[0], 0)]
        while heap and -heap[0][0] >= floor:
            _, node = heapq.heappop(heap)
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(heap, (-bounds[child], child))
                continue
            start, end = self.spans[node]
            found = (self.vectors[start:end] @ query).astype(np.int64)
            near = (found >= floor) & (self.ids[start:end] != own)
            ids = np.concatenate((ids, self.ids[start:end][near]))
            scores = np.concatenate((scores, found[near]))
            if len(ids) >= k or self.shared_ids:
                best = np.lexsort((ids, -scores))
                if self.shared_ids:
                    best = best[np.sort(np.unique(ids[best], return_index=True)[1])]
                ids, scores = ids[best[:k]], scores[best[:k]]
                if len(ids) == k:
                    floor = max(floor, int(scores[-1]))
        return ids, scores


def packed(rows: DataFrame, by: list[str]) -> DataFrame:
    """One row per group of ``rows`` (id, vector, floor): its columns as binary arrays of whole numbers."""

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.array(group["vector"].tolist(), dtype=np.int64)
        columns = [group["id"].to_numpy(np.int64), group["floor"].to_numpy(np.int64), vectors]
        return pd.DataFrame([[*key, *[c.tobytes() for c in columns]]], columns=[*by, "ids", "floors", "vectors"])

    schema = ", ".join(f"{c} long" for c in by) + ", ids binary, floors binary, vectors binary"
    return rows.groupBy(*by).applyInPandas(pack, schema)


def search_blocks(queries: DataFrame, shards: DataFrame, k: int) -> DataFrame:
    """query_id, vec_id, score: the best ``k`` of a shard for each query of each block sent to it."""

    def numbers(data: bytes) -> np.ndarray:
        return np.frombuffer(data, np.int64)

    def search(pair: pd.DataFrame) -> pd.DataFrame:
        results = []
        for row in pair.itertuples():
            ids, own, floors = numbers(row.shard_ids), numbers(row.ids), numbers(row.floors)
            vectors, wanted = numbers(row.shard_vectors).reshape(len(ids), -1), numbers(row.vectors).reshape(len(own), -1)
            largest = float(np.abs(vectors.astype(float)).max(initial=0)) * float(np.abs(wanted.astype(float)).max(initial=0))
            if largest * vectors.shape[1] < _EXACT_DOUBLE:
                vectors, wanted = vectors.astype(float), wanted.astype(float)
            tree = Tree(ids, vectors)
            bounds = np.maximum(wanted, 0) @ tree.high.T + np.minimum(wanted, 0) @ tree.low.T
            for i, query_id in enumerate(own):
                near, scores = tree.search(query_id, wanted[i], bounds[i], k, int(floors[i]))
                results.append(pd.DataFrame({"query_id": query_id, "vec_id": near, "score": scores}))
        return pd.concat(results)

    pairs = queries.join(shards.select("shard", F.col("ids").alias("shard_ids"), F.col("vectors").alias("shard_vectors")), "shard")
    # Searching is heavy on few bytes, so the pairs are dealt out by number, not by size.
    spark = queries.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return pairs.repartition(tasks, "shard", "block").groupBy("shard", "block").applyInPandas(
        search, "query_id long, vec_id long, score long"
    )


def best_of(found: DataFrame, k: int) -> DataFrame:
    """query_id, vec_id, score and ``rank`` of each query's ``k`` best ids; ties go to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def exact_top_k(vectors: DataFrame, is_query: str, k: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best rows for every row where ``is_query`` holds.

    ``vectors`` holds id (long) and vector (array of long).  The score is the
    inner product; shorter vectors count as ending in zeros.  Every id but the
    query's own is a candidate; a query gets fewer than ``k`` rows only if there
    are fewer.  Repeated rows count once, and between ids with several vectors
    the highest score counts.  Rows with a NULL id or vector take no part.
    """
    vectors = stored(vectors.where("id IS NOT NULL AND vector IS NOT NULL").select("id", "vector").distinct(), "vectors")
    count, dims = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    shards = max(1, -(-count // SHARD_ROWS))
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(max(1, dims or 0)) - F.size("vector")))
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard")
    rows = vectors.select("id", filled.alias("vector"), F.lit(int(_LOWEST)).alias("floor"), shard)
    trees = stored(packed(rows, ["shard"]), "vector-shards")
    queries = rows.where(is_query)

    at_home = search_blocks(packed(queries.withColumn("block", F.lit(0).cast("long")), ["shard", "block"]), trees, k)
    floors = best_of(at_home, k).groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("kth"))
    informed = queries.join(floors, F.col("id") == F.col("query_id"), "left").withColumn("floor", F.coalesce("kth", "floor"))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK_ROWS))
    dealt = informed.select("id", "vector", "floor", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
    everywhere = packed(dealt, ["block"]).withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    return best_of(search_blocks(everywhere, trees, k), k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every 20th one, by inner product of whole-number components."""
    component = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = read_table(spark, folder, "embeddings").where(finite).select(
        F.col("vec_id").alias("id"), F.transform(component, lambda x: F.floor(COMPONENT_SCALE * x)).alias("vector")
    )
    return exact_top_k(vectors, f"id % {QUERY_STEP} = 0")
