"""Compressing vectors to short codes with ball k-means.

A vector is cut into equal parts.  Each part position has a codebook of 16
entries, and a part's code is the number of the nearest entry.  Codebooks are
fitted in rounds that assign every part and then move each entry to the mean of
its parts.

Most parts stay where they are, and ball k-means proves that cheaply.  The parts
of an entry form a ball around it.  Only entries nearer than twice the ball's
radius are its neighbours.  A part closer to its entry than half the way to the
nearest neighbour is in the ball's stable core and needs no comparison.  Rings
around the core, one for each neighbour, tell how many of the neighbours a part
has to be compared with.  All figures are whole numbers, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclim.llm.tables import stored
from agroclim.sources.tables import read_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Components become whole numbers of this fineness.
COMPONENT_SCALE = 4096
# Components that one packed block of vectors holds: 8 MB.
BLOCK_COMPONENTS = 1 << 20


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance between the last axes of ``a`` and ``b``."""
    return np.square(a - b).sum(axis=-1)


def nearest_entries(points: np.ndarray, codes: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest entry of ``book`` and its squared distance; ties go to the lower entry.

    ``codes`` are any entries to start from, best those of the round before.
    """
    codes, errors = codes.copy(), np.zeros(len(points), np.int64)
    gaps = squared(book[:, None], book[None])
    balls = [np.flatnonzero(codes == entry) for entry in range(len(book))]
    for entry, ball in enumerate(balls):
        if not len(ball):
            continue
        own = squared(points[ball], book[entry])
        best, choice = own.copy(), np.full(len(ball), entry)
        neighbours = [n for n in np.argsort(gaps[entry], kind="stable") if n != entry and gaps[entry, n] <= 4 * own.max()]
        # Neighbours come nearest first, so each ring lies within the one before it.
        ring = np.arange(len(ball))
        for near in neighbours:
            ring = ring[4 * own[ring] >= gaps[entry, near]]
            found = squared(points[ball[ring]], book[near])
            closer = (found < best[ring]) | ((found == best[ring]) & (near < choice[ring]))
            best[ring[closer]], choice[ring[closer]] = found[closer], near
        codes[ball], errors[ball] = choice, best
    return codes, errors


def packed_blocks(vectors: DataFrame, width: int) -> DataFrame:
    """``vectors`` (row, vector) in blocks: the rows, their components and their codes, all 0 so far."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(1, BLOCK_COMPONENTS // width)
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                rows = pa.ListArray.from_arrays([0, part.num_rows], pa.concat_arrays([part["row"]]))
                numbers = part["vector"].flatten().to_numpy(zero_copy_only=False).astype("<i8")
                codes = bytes(part.num_rows * PARTS)
                yield pa.RecordBatch.from_arrays([rows, pa.array([numbers.tobytes()]), pa.array([codes])], ["rows", "vectors", "codes"])

    schema = vectors.select(F.array("row").alias("rows"), F.lit(b"").alias("vectors"), F.lit(b"").alias("codes")).schema
    return vectors.select("row", "vector").mapInArrow(pack, schema)


def assigned(batch: pa.RecordBatch, books: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of ``batch``: its number, its parts by position, and their new codes and errors."""
    for i in range(batch.num_rows):
        codes = np.frombuffer(batch["codes"][i].as_py(), np.uint8).reshape(-1, PARTS).T
        points = np.frombuffer(batch["vectors"][i].as_py(), "<i8").reshape(codes.shape[1], PARTS, -1).transpose(1, 0, 2)
        results = [nearest_entries(*each) for each in zip(points, codes, books)]
        yield i, points, np.array([r[0] for r in results]), np.array([r[1] for r in results])


def next_round(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """``blocks`` with new codes, and ``sums``: for each position and entry, its parts' sum and their number."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, points, codes, _ in assigned(batch, books):
                sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
                for position in range(PARTS):
                    np.add.at(sums[position, :, :-1], codes[position], points[position])
                    sums[position, :, -1] = np.bincount(codes[position], minlength=books.shape[1])
                block = [batch["rows"].slice(i, 1), batch["vectors"].slice(i, 1), pa.array([codes.T.astype(np.uint8).tobytes()])]
                yield pa.RecordBatch.from_arrays([*block, pa.array([sums.ravel()], pa.list_(pa.int64()))], ["rows", "vectors", "codes", "sums"])

    columns = ["rows", "vectors", "codes"]
    schema = blocks.select(*columns, F.array(F.lit(0).cast("long")).alias("sums")).schema
    return blocks.select(*columns).mapInArrow(assign, schema)


def moved_entries(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` with each entry at the mean of its parts, rounded down; entries without parts stay."""
    totals = blocks.select(F.posexplode("sums").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).collect()
    sums = np.zeros(books.shape[0] * books.shape[1] * (books.shape[2] + 1), np.int64)
    sums[[t["at"] for t in totals]] = [t["n"] for t in totals]
    sums = sums.reshape(*books.shape[:2], -1)
    counts = sums[..., -1:]
    return np.where(counts > 0, sums[..., :-1] // np.maximum(counts, 1), books)


def compress_vectors(vectors: DataFrame, id_column: str = "id") -> tuple[DataFrame, np.ndarray]:
    """Codes of all ``vectors``, and the codebooks (position, entry, component).

    ``vectors`` holds an id and vector (array of long).  The result has all
    columns but vector, and code (two hexadecimal digits for each part) and
    error (squared distance to the codes' entries).  Codebooks start from the
    vectors with the smallest ids, missing ids last; of vectors that share an id
    the smaller one comes first.  With fewer vectors than entries, codebooks
    have as many entries as there are vectors.  Shorter vectors count as ending
    in zeros.  Rows without a vector take no part.  Components must stay below a
    hundred million, so that squared distances fit in 64 bits.
    """
    vectors = vectors.where("vector IS NOT NULL")
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = PARTS * max(1, -(-longest // PARTS))
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    kept = [c for c in vectors.columns if c != "vector"]
    rows = vectors.select(F.struct(*kept).alias("row"), filled.alias("vector"))
    first = rows.orderBy(F.asc_nulls_last(F.col("row")[id_column]), "vector").limit(ENTRIES).select("vector").collect()
    books = np.array([r["vector"] for r in first], np.int64).reshape(len(first), PARTS, width // PARTS).transpose(1, 0, 2)

    blocks = stored(packed_blocks(rows, width), "vector-blocks")
    for _ in range(ROUNDS if first else 0):
        blocks = stored(next_round(blocks, books), "vector-codes")
        books = moved_entries(blocks, books)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, _, codes, errors in assigned(batch, books):
                text = codes.T.astype(np.uint8).tobytes().hex()
                pairs = [text[at : at + 2 * PARTS] for at in range(0, len(text), 2 * PARTS)]
                yield pa.RecordBatch.from_arrays([batch["rows"][i].values, pa.array(pairs), pa.array(errors.sum(axis=0))], ["row", "code", "error"])

    schema = rows.select("row", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return blocks.select("rows", "vectors", "codes").mapInArrow(unpack, schema).select("row.*", "code", "error"), books


def whole_numbers(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; NULL if any is missing or not finite."""
    component = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(component, lambda x: F.floor(scale * x)))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, the error of all with its label, and a digest of the codebooks."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "label", whole_numbers(F.col("embedding"), COMPONENT_SCALE).alias("vector"))
    codes, books = compress_vectors(vectors, "vec_id")
    codes = stored(codes, "embedding-codes")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    listing = ",".join(map(str, books.ravel().tolist()))
    return codes.join(stored(by_label, "label-errors"), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(sha256(listing.encode()).hexdigest()).alias("codebooks_sha256")
    )
