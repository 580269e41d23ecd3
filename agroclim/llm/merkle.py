"""A Merkle manifest of a dataset, and a proof for every row.

The rows of a stratum, such as a language, are the leaves of one tree; the tops
of these trees are the leaves of another, whose top vouches for the whole
dataset.  A row's proof is the list of sibling digests on its way up.

Proofs are made for a partition of neighbouring leaves at a time.  A partition
derives all nodes between its own leaves.  Of the nodes outside it only the
smallest set that completes all its proofs is fetched, each of them once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from agroclim.llm.tables import stored
from agroclim.sources.tables import read_table

# A partition holds 2 to this power leaves, aligned, so it has one top node this many levels up.
PARTITION_LEVELS = 12
# The tree over the strata's trees.
TOP_TREE = -1
# One document in so many is altered to show that its proof then fails.
ALTERED_STEP = 7
_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits
_NODES = "tree long, level int, position long, width long, hash string"


def digest(*parts: str) -> str:
    """Hexadecimal SHA-256 of the parts, joined."""
    return sha256("".join(parts).encode()).hexdigest()


def level_above(hashes: list[str]) -> list[str]:
    """Every two neighbours' common digest; a last one without neighbour is hashed alone."""
    return [digest(*hashes[i : i + 2]) for i in range(0, len(hashes), 2)]


def missing_nodes(positions: list[int], width: int) -> list[tuple[int, int]]:
    """Level and position of the fewest nodes that complete the proofs of the leaves at ``positions``.

    ``width`` is the tree's number of leaves.  Nodes that follow from the leaves
    or from other missing nodes are not listed.
    """
    missing, known, level = [], set(positions), 0
    while width > 1:
        missing += [(level, p ^ 1) for p in sorted(known) if p ^ 1 not in known and p ^ 1 < width]
        known, width, level = {p >> 1 for p in known}, (width + 1) // 2, level + 1
    return missing


def in_tree_order(leaves: DataFrame) -> DataFrame:
    """``leaves`` (stratum, id, leaf, ...) with tree, position in the tree and width, the tree's number of leaves.

    Leaves are sorted over all tasks; each task's share of a stratum is then
    numbered from the number of leaves before it.
    """
    order = ["stratum", "id", "leaf"]
    dealt = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(dealt.withColumn("key", F.monotonically_increasing_id()), "sorted-leaves")
    part = F.shiftright("key", _ROW_BITS)
    runs = rows.groupBy("stratum", part.alias("part")).agg(F.min("key").alias("first"), F.count("*").alias("rows"))
    of_tree = Window.partitionBy("stratum")
    before = of_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("stratum").alias("of"),
        F.col("part").alias("run"),
        (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(of_tree).alias("width"),
        # Few rows: one for each task and stratum.
        (F.dense_rank().over(Window.orderBy(F.asc_nulls_first("stratum"))) - 1).cast("long").alias("tree"),
    )
    placed = rows.join(stored(runs, "leaf-runs"), F.col("stratum").eqNullSafe(F.col("of")) & (part == F.col("run")))
    return placed.select("tree", (F.col("key") + F.col("shift")).alias("position"), "width", *leaves.columns)


def partition_of() -> Column:
    """The partition that a node's position belongs to."""
    return F.shiftright("position", PARTITION_LEVELS)


def nodes_above(nodes: DataFrame, only_top: bool = False) -> DataFrame:
    """The nodes of up to ``PARTITION_LEVELS`` levels above ``nodes``, which are of one level.

    With ``only_top``, of each partition only its top node.
    """

    def climb(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("position")
        tree, level, first, width = (int(group[c].iloc[0]) for c in ("tree", "level", "position", "width"))
        hashes, found = group["hash"].tolist(), []
        for _ in range(PARTITION_LEVELS):
            if width == 1:
                break
            hashes, level, first, width = level_above(hashes), level + 1, first >> 1, (width + 1) // 2
            found = ([] if only_top else found) + [(tree, level, first + i, width, h) for i, h in enumerate(hashes)]
        return pd.DataFrame(found, columns=["tree", "level", "position", "width", "hash"])

    return dealt(nodes.withColumn("partition", partition_of())).groupBy("tree", "partition").applyInPandas(climb, _NODES)


def dealt(rows: DataFrame) -> DataFrame:
    """``rows`` dealt out by tree and partition; hashing is heavy on few bytes, so by number, not by size."""
    spark = rows.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return rows.repartition(tasks, "tree", "partition")


def all_above(leaves: DataFrame, only_tops: bool) -> list[DataFrame]:
    """Tables of all nodes above ``leaves``; with ``only_tops``, without those between a partition's leaves and its top."""
    widest = leaves.agg(F.max("width")).first()[0] or 0
    newest, found = leaves.where("width > 1"), []
    while widest > 1:
        found.append(stored(nodes_above(newest, only_tops and not found), "tree-nodes"))
        newest = found[-1].where(f"width > 1 AND level % {PARTITION_LEVELS} = 0")
        widest = -(-widest >> PARTITION_LEVELS)
    return found


def manifest_nodes(leaves: DataFrame) -> DataFrame:
    """The nodes that vouch for ``leaves`` (tree, position, width, leaf): tree, level, position, width, hash.

    These are each stratum's nodes from its partitions' tops upwards, and the
    whole tree over the strata (tree -1), whose last node is the dataset's root.
    """
    nodes = leaves.select("tree", F.lit(0).alias("level"), "position", "width", F.col("leaf").alias("hash"))
    strata = reduce(DataFrame.unionByName, [nodes.where("width = 1"), *all_above(nodes, only_tops=True)])
    tops = strata.where("width = 1").withColumns({"level": F.lit(0), "position": F.col("tree"), "tree": F.lit(TOP_TREE).cast("long")})
    tops = stored(tops.withColumn("width", F.count("*").over(Window.partitionBy("tree"))), "stratum-roots")
    return reduce(DataFrame.unionByName, [strata, tops, *all_above(tops, only_tops=False)])


def prove(rows: DataFrame) -> DataFrame:
    """A proof for each of ``rows``, checked against the digest that the row has by now.

    ``rows`` holds stratum, id, leaf (the digest that the manifest was made of)
    and claimed (the present digest).  The result holds id, leaf, subroot (top
    of the stratum's tree), root, proof (sibling digests from the leaf up),
    folded_root (what claimed and proof give) and verified (whether that is the
    root).

    Leaves are in order of id, missing ids first; of rows that share an id the
    smaller digest comes first.  Rows without a stratum form a tree of their
    own.  An empty table has no rows and no root.
    """
    leaves = in_tree_order(rows).withColumn("partition", partition_of())
    nodes = stored(manifest_nodes(leaves), "manifest")
    trees = nodes.where(f"tree = {TOP_TREE} AND level = 0").count()

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            wanted = []
            for tree, partition, width in batch.itertuples(index=False):
                own = range(partition << PARTITION_LEVELS, min(partition + 1 << PARTITION_LEVELS, width))
                wanted += [(tree, partition, tree, *node) for node in missing_nodes(own, width)]
                over = [*missing_nodes([tree], trees), ((trees - 1).bit_length(), 0)]
                wanted += [(tree, partition, TOP_TREE, *node) for node in over]
            yield pd.DataFrame(wanted, columns=["tree", "partition", "of", "level", "position"])

    def expand(own: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
        """All proofs of a partition, from its own leaves and the fetched nodes."""
        own = own.sort_values("position")
        known = {tuple(node): value for *node, value in fetched[["of", "level", "position", "hash"]].itertuples(index=False)}
        tree, first, width = (int(own[c].iloc[0]) for c in ("tree", "position", "width"))
        hashes, across = own["leaf"].tolist(), width
        for level in range(PARTITION_LEVELS + 1):
            known.update(((tree, level, (first >> level) + i), h) for i, h in enumerate(hashes))
            if across == 1:
                break
            hashes, across = level_above(hashes), (across + 1) // 2

        def climb(value: str, position: int) -> tuple[str, str, list[str]]:
            """Subroot, root and siblings on the way up from a leaf."""
            tops, siblings = [], []
            for of, position, across in ((tree, position, width), (TOP_TREE, tree, trees)):
                level = 0
                while across > 1:
                    run = [value]
                    if position ^ 1 < across:
                        siblings.append(known[of, level, position ^ 1])
                        run.insert(1 - (position & 1), siblings[-1])
                    value, position, across, level = digest(*run), position >> 1, (across + 1) // 2, level + 1
                tops.append(value)
            return *tops, siblings

        root, found = known[TOP_TREE, (trees - 1).bit_length(), 0], []
        for row_id, leaf, claimed, position in own[["id", "leaf", "claimed", "position"]].itertuples(index=False):
            subroot, folded, proof = climb(leaf, position)
            if claimed != leaf:
                folded = climb(claimed, position)[1]
            found.append((row_id, leaf, subroot, root, proof, folded, folded == root))
        return pd.DataFrame(found, columns=["id", "leaf", "subroot", "root", "proof", "folded_root", "verified"]).astype({"id": own["id"].dtype})

    partitions = leaves.groupBy("tree", "partition").agg(F.first("width").alias("width"))
    asked = partitions.mapInPandas(ask, "tree long, partition long, of long, level int, position long")
    vouching = nodes.select(F.col("tree").alias("of"), "level", "position", "hash")
    fetched = dealt(asked.join(vouching, ["of", "level", "position"]))
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, leaf string, subroot string, root string, proof array<string>, folded_root string, verified boolean"
    return dealt(leaves).groupBy("tree", "partition").cogroup(fetched.groupBy("tree", "partition")).applyInPandas(expand, schema)


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 over the columns, each as its length in bytes, a colon and its value, or ``-`` for NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """A proof for every document, after every seventh or so had its character count changed."""
    docs = read_table(spark, folder, "documents")

    def leaf(n_chars: Column) -> Column:
        return leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % ALTERED_STEP == 0
    digests = docs.select(
        F.col("lang").alias("stratum"),
        F.col("doc_id").alias("id"),
        leaf(F.col("n_chars")).alias("leaf"),
        F.when(altered, leaf(F.col("n_chars") + 1)).alias("other"),
    )
    proofs = prove(stored(digests, "leaves").select("stratum", "id", "leaf", F.coalesce("other", "leaf").alias("claimed")))
    return proofs.select(
        F.col("id").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )
