"""Connected components of a link table, computed with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agroclim.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (columns a, b; long) the smallest node it can reach.

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest node among them, which turns every component into a star in a
    few rounds.  A round is two aggregations with map-side combining and two
    equi-joins; it is checkpointed, so an executor lost later costs no earlier
    round.  Returns node, component; links with a NULL end are ignored.
    """
    checkpoint_root(links.sparkSession)
    edges = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        edges = _link_to_smallest(_link_to_smallest(edges, larger=True), larger=False).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select("node", F.col("low").alias("component")).unionByName(roots)


def _link_to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Relink each node's larger (or smaller) neighbours to the smallest node around it."""
    down = edges.select(F.col("node").alias("centre"), F.col("low").alias("other"))
    up = edges.select(F.col("low").alias("centre"), F.col("node").alias("other"))
    around = down.unionByName(up) if larger else down
    lowest = around.groupBy("centre").agg(F.least(F.min("other"), F.col("centre")).alias("lowest"))
    moved = (up if larger else down).join(lowest, "centre")
    relinked = moved.select(F.col("other").alias("node"), F.col("lowest").alias("low"))
    if not larger:
        relinked = relinked.unionByName(lowest.select(F.col("centre").alias("node"), F.col("lowest").alias("low")))
    return relinked.where("node <> low").distinct()
