"""Sharding by Karmarkar-Karp differencing: shards of near-equal bytes from indivisible groups.

A partial partition splits some groups over all shards.  Differencing combines
the two partial partitions of largest spread, the heaviest shard of one with
the lightest of the other, until one is left.  Groups are dealt to bins, each
bin is combined by one task, and the bins' partial partitions are combined in
the same way in the next level, so no task ever sees more than one bin.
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

SHARDS = 40
# Bytes that a stored document takes besides its text.
ROW_OVERHEAD = 16
# Partial partitions that one task combines: groups in the first level, then bins.
UNITS_PER_BIN = 1 << 14
# Rows of a shard are numbered in so many slices.
SLOT_SLICES = 1024


def difference(sums: np.ndarray) -> np.ndarray:
    """Combine partial partitions (rows; a size per part) into one of as many parts.

    Returns, for each row and part, the part of the result that it goes to.
    """
    units, parts = sums.shape
    order = np.argsort(-sums, axis=1, kind="stable")
    held = list(np.take_along_axis(sums, order, axis=1))
    heap = [(int(s[-1] - s[0]), i) for i, s in enumerate(held)]  # minus the spread: largest first
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        together = held[a] + held[b][::-1]
        ranks = np.argsort(-together, kind="stable")
        merges.append((a, b, ranks))
        held.append(together[ranks])
        held[a] = held[b] = None
        heapq.heappush(heap, (int(held[-1][-1] - held[-1][0]), len(held) - 1))
    places = np.empty((units + len(merges), parts), np.int32)
    places[-1] = np.arange(parts)
    for node in range(len(merges) - 1, -1, -1):
        a, b, ranks = merges[node]
        places[a, ranks] = places[units + node]
        places[b, parts - 1 - ranks] = places[units + node]
    result = np.empty((units, parts), np.int32)
    np.put_along_axis(result, order, places[:units], axis=1)
    return result


def balanced_shards(groups: DataFrame, shards: int = SHARDS) -> DataFrame:
    """key and shard (from 0) of every group of ``groups`` (key: distinct, long; size: long)."""

    def combine(units: pd.DataFrame) -> pd.DataFrame:
        units = units.sort_values(["unit", "part"])
        rows, at = np.unique(units["unit"].to_numpy(), return_inverse=True)
        sums = np.zeros((len(rows), shards), np.int64)
        parts = units["part"].to_numpy()
        sums[at, parts] = units["size"].to_numpy()
        return units.assign(to=difference(sums)[at, parts])[["unit", "part", "bin", "to"]]

    placed = groups.select("key", "size", F.col("key").alias("unit"), F.lit(0).alias("part"))
    count = groups.count()
    while True:
        bins = max(1, -(-count // UNITS_PER_BIN))
        units = placed.groupBy("unit", "part").agg(F.sum("size").alias("size"))
        dealt = units.withColumn("bin", F.pmod(F.xxhash64("unit"), F.lit(bins)))
        moved = dealt.groupBy("bin").applyInPandas(combine, "unit long, part int, bin long, to int")
        placed = placed.join(moved, ["unit", "part"]).select("key", "size", F.col("bin").alias("unit"), F.col("to").alias("part"))
        placed = stored(placed, "shards")
        if bins == 1:
            return placed.select("key", F.col("part").alias("shard"))
        count = bins


def with_slots(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``slot``: each shard's rows numbered from 0 without gaps.

    A shard is numbered in slices, each from the number of rows in the slices
    before it, so no task sorts a whole shard.
    """
    sliced = stored(rows.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(SLOT_SLICES)).cast("int")), "shard-rows")
    earlier = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = sliced.groupBy("shard", "_slice").agg(F.count("*").alias("_rows"))
    starts = counts.select("shard", "_slice", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    number = F.row_number().over(Window.partitionBy("shard", "_slice").orderBy(*order))
    numbered = sliced.withColumn("_number", number).join(starts, ["shard", "_slice"])
    return numbered.withColumn("slot", F.col("_start") + F.col("_number") - 1).drop("_slice", "_start", "_number")


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id, size, text_crc32, shard and slot of every row; equal texts share a shard.

    Size is the text's UTF-8 bytes plus 16; a NULL text counts as empty.  Texts
    whose 64-bit keys collide share a shard too, which does no harm.  A group
    larger than an even share makes its shard that large.  Rows with equal ids
    each get a slot of their own.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    sized = docs.select(
        F.col(id_column),
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    )
    sized = stored(sized, "document-sizes")
    groups = stored(sized.groupBy("key").agg(F.sum("size").alias("size")), "text-groups")
    rows = sized.join(balanced_shards(groups, shards), "key").drop("key")
    return with_slots(rows, [id_column, "text_crc32"])


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, balanced by bytes."""
    return shard_documents(read_table(spark, folder, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
