"""SimHash near-duplicate groups by exact, tiled comparison of all fingerprints.

A document's fingerprint holds the majority bit of its shingles' hashes, so
similar texts get fingerprints that differ in few bits.  Equal fingerprints are
merged first.  The distinct ones are packed into tiles of one population count
each; two tiles can only hold a link if their counts differ by at most the
allowed distance, and only those pairs are compared, with exclusive-or and bit
counts over whole tiles.  A pair of tiles reports a spanning forest of its
links, never all pairs, so thousands of near copies stay a short list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclim.llm.components import connected_components
from agroclim.llm.tables import in_small_batches, stored
from agroclim.session import checkpoint_root
from agroclim.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Fingerprints in one tile: 2 MB with their ids.
TILE_ROWS = 1 << 17
# Shingles hashed before their bits are added up.
SHINGLE_BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 of every shingle, repeats included; 0 without words.

    A to Z are lower-cased, words are separated by ASCII white space, and a text
    shorter than a shingle is one shingle.
    """
    found = (text or b"").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(found) - shingle_words + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, SHINGLE_BLOCK):
        spans = zip(starts[at : at + SHINGLE_BLOCK], ends[at : at + SHINGLE_BLOCK])
        hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """id and fingerprint (long, the 64 bits as a signed number) of every row."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    return in_small_batches(rows).mapInArrow(scan, "id long, fingerprint long")


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``roots`` (each entry's smallest linked position) after linking positions ``a`` and ``b``."""
    while True:
        at, to = roots[a], roots[b]
        apart = at != to
        if not apart.any():
            return roots
        a, b, at, to = a[apart], b[apart], at[apart], to[apart]
        np.minimum.at(roots, np.maximum(at, to), np.minimum(at, to))
        while not np.array_equal(up := roots[roots], roots):
            roots = up


def tile_links(left: np.ndarray, right: np.ndarray, max_distance: int) -> np.ndarray:
    """Spanning forest of the links between two arrays of fingerprints.

    Returns positions in ``left`` followed by ``right``: row i links position
    ``[i, 0]`` to ``[i, 1]``.  Memory stays at a few MB whatever the tile size.
    """
    roots = np.arange(len(left) + len(right))
    for i in range(0, len(left), 64):
        rows = left[i : i + 64, None]
        # Of a tile against itself, one half says it all.
        for j in range(i // 4096 * 4096 if left is right else 0, len(right), 4096):
            near = np.bitwise_count(rows ^ right[None, j : j + 4096]) <= max_distance
            if near.any():
                a, b = np.nonzero(near)
                roots = merge_roots(roots, a + i, b + j + len(left))
    linked = np.nonzero(roots != np.arange(len(roots)))[0]
    return np.column_stack((linked, roots[linked]))


def near_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links a, b (ids) that connect all rows whose fingerprints differ in at most ``max_distance`` bits.

    ``prints`` holds distinct fingerprints with one id each.  Tiles are numbered
    by population count, so the tiles one has to be compared with are a range.
    How many fingerprints there are of each count -- 65 numbers -- tells where
    each count's tiles start.
    """
    spark = prints.sparkSession
    rows = prints.withColumn("ones", F.bit_count("fingerprint"))
    counts = {r["ones"]: r["count"] for r in rows.groupBy("ones").count().collect()}
    starts = [0]
    for ones in range(65):
        starts.append(starts[-1] - (-counts.get(ones, 0) // TILE_ROWS))

    def start_of(ones: Column) -> Column:
        """The first tile of population count ``ones``, which may lie outside 0 to 64."""
        return F.get(F.lit(starts), F.least(F.greatest(ones, F.lit(0)), F.lit(65)))

    first, after = start_of(F.col("ones")), start_of(F.col("ones") + 1)
    tiled = rows.withColumn("tile", first + F.pmod(F.xxhash64("fingerprint"), after - first))

    def pack(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        values, ids = tile["fingerprint"].to_numpy(np.int64).tobytes(), tile["id"].to_numpy(np.int64).tobytes()
        return pd.DataFrame({"ones": [key[0]], "tile": [key[1]], "fingerprints": [values], "ids": [ids]})

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        values = [np.frombuffer(v, np.uint64) for v in pair["fingerprints"]]
        ids = [np.frombuffer(v, np.int64) for v in pair["ids"]]
        links = tile_links(values[0], values[-1], max_distance)
        ids = np.concatenate((ids[0], ids[-1]))
        links = links[ids[links[:, 0]] != ids[links[:, 1]]]
        return pd.DataFrame({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    packed = tiled.groupBy("ones", "tile").applyInPandas(pack, "ones int, tile long, fingerprints binary, ids binary")
    near = F.sequence(start_of(F.col("ones") - max_distance), start_of(F.col("ones") + max_distance + 1) - 1)
    # Each tile goes once to every pair it is part of, one copy at a time.
    pairs = packed.select("*", F.explode(near).alias("other")).select(
        F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "fingerprints", "ids"
    )
    # Comparing is heavy on few bytes, so the pairs are dealt out by number, not by size.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return pairs.repartition(tasks, "low", "high").groupBy("low", "high").applyInPandas(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """id, fingerprint (16 hex digits) and component_id of every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over fingerprints
    differing in at most ``max_distance`` bits, the row's own included.  NULL,
    empty and blank texts have fingerprint zero and link like any other.  Ids
    should be unique: rows that share one each get a result, and their groups
    may join.  A row without an id gets the component of its fingerprint (NULL
    if no row of that fingerprint has an id).  Other columns are ignored; an
    empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, id_column, text_column, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    links = near_links(distinct.where("id IS NOT NULL"), max_distance)
    components = connected_components(links).select(F.col("node").alias("id"), "component")
    groups = distinct.join(components, "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(id_column),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def one_of_each(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Exactly one row of ``docs`` per near-duplicate group: the one with the smallest id.

    Groups are those of the texts alone.  Ids may be missing or shared: a row
    without an id stays only if its whole group has none, and of several rows
    with the smallest id one stays.
    """
    numbered = docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key"))
    rows = stored(numbered, "numbered-rows")  # written, so that the keys stay the same
    prints = stored(fingerprints(rows.select("key", F.col("row")[text_column].alias("text")), "key", "text", shingle_words), "fingerprints")
    ids = rows.select(F.col("key").alias("id"), F.col("row")[id_column].alias("given"))
    choice = F.struct(F.col("given").isNull().alias("missing"), "given", "id")
    distinct = stored(prints.join(ids, "id").groupBy("fingerprint").agg(F.min(choice).alias("first")), "distinct-fingerprints")
    links = near_links(distinct.select(F.col("fingerprint").alias("id"), "fingerprint"), max_distance)
    components = connected_components(links).select(F.col("node").alias("fingerprint"), "component")
    groups = distinct.join(components, "fingerprint", "left").groupBy(F.coalesce("component", "fingerprint"))
    kept = groups.agg(F.min("first").alias("first")).select(F.col("first.id").alias("id"))
    copies = stored(prints.join(kept, "id", "left_anti").select(F.col("id").alias("key")), "copies")
    return rows.join(copies, "key", "left_anti").select("row.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: doc_id, fingerprint, component_id."""
    return near_duplicates(read_table(spark, folder, "documents"))
