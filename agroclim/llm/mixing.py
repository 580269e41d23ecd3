"""Mixing sources to target weights by capped water-filling.

Each source's target is its weight's share of the mix.  A source can be
repeated only so often, so sources whose target exceeds that are held at their
cap and the excess goes to the others by weight, until no target is above its
cap.  Documents are then repeated: every one the whole number of times, and a
seeded draw of them once more, cut where the source's target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from agroclim.llm.tables import stored
from agroclim.llm.text import word_count
from agroclim.operators.ids import with_dense_ids
from agroclim.sources.tables import read_table

MAX_EPOCHS = 3
SEED = 42
# Weights dealt to the sources in the order of their names, over and over.
WEIGHT_CYCLE = (1, 2, 3)
# Draws are cut into 4,096 ranges (the top 12 bits) to find where a source's target is met.
_RANGE_BITS = 52


def cyclic_weights(sources: DataFrame, cycle: tuple[int, ...] = WEIGHT_CYCLE) -> DataFrame:
    """``sources`` (a row per source) with ``weight``: the cycle dealt by code point order, NULL last."""
    ranked = with_dense_ids(sources.orderBy(F.col("source").asc_nulls_last()), after=-1, column="_rank")
    weight = F.element_at(F.array(*map(F.lit, cycle)), (F.col("_rank") % len(cycle) + 1).cast("int"))
    return ranked.withColumn("weight", weight.cast("double")).drop("_rank")


def fill_targets(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``, the words the mix should take of each.

    The targets add up to all words.  A pass computes the level per weight that
    the sources below their cap share and clamps those it overflows; only three
    sums per pass come to the driver.  Missing or negative weights count as 0.
    """
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    while True:
        full = cap < weight * level
        at_cap, held, free = sources.agg(
            F.count_if(full), F.sum(F.when(full, cap)), F.sum(F.when(~full, weight))
        ).first()
        if at_cap == clamped:
            break
        clamped = at_cap
        if not free:  # every source is at its cap
            break
        level = (total - (held or 0.0)) / free
    return sources.withColumn("target", F.least(cap, weight * level))


def draw(id_column: str, seed: int) -> Column:
    """A number from the whole range of long, fixed by the document's id and the seed."""
    return F.xxhash64(F.lit(seed), F.col(id_column))


def repetition_plan(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``whole`` (times every document is taken) and ``cut``: draws up to it are taken once more.

    ``sized`` holds source, size and draw.  Sizes are summed per source and
    range of draws first; only the range in which the target is met is looked
    at row by row, so no task sees all of a large source.
    """
    whole = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))).cast("int")
    plan = targets.withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    in_range = F.shiftright("draw", _RANGE_BITS)
    ranges = sized.groupBy("source", in_range.alias("range")).agg(F.sum("size").alias("size"))
    earlier = Window.partitionBy("source").rowsBetween(Window.unboundedPreceding, -1)
    summed = ranges.withColumn("before", F.coalesce(F.sum("size").over(earlier.orderBy("range")), F.lit(0)))
    met = (
        summed.alias("r")
        .join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
        .where("before <= rest AND rest < before + r.size")
        .select("p.source", "range", "before", "rest")
    )
    close = (
        sized.alias("d")
        .join(met.alias("m"), F.col("d.source").eqNullSafe(F.col("m.source")) & (in_range == F.col("range")))
        .groupBy("m.source", "range", "before", "rest", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("start", F.col("before") + F.coalesce(F.sum("size").over(earlier.orderBy("draw")), F.lit(0)))
    )
    # The document across the target is taken if that ends nearer to it.
    taken = F.max(F.when(F.col("start") + F.col("size") / 2 <= F.col("rest"), F.col("draw")))
    first = F.min(F.shiftleft("range", _RANGE_BITS))
    cuts = close.groupBy("source").agg(F.coalesce(taken, first - 1).alias("cut"))
    joined = plan.alias("p").join(cuts.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left")
    return joined.select("p.source", "source_size", "target", "whole", "cut")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``row`` (the row of ``docs`` as a struct), size, source_size, target and times.

    ``times`` is how often the mix takes the document, at most ``max_epochs``;
    reruns agree.  ``weights`` holds source and weight, by default
    :func:`cyclic_weights`.  NULL is a source of its own.  A document without
    words has size 0.  Rows with equal ids are drawn together.
    """
    size = word_count(F.col(text_column)).alias("size")
    sized = stored(docs.select("source", size, draw(id_column, seed).alias("draw")), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        sources = cyclic_weights(sources)
    else:
        named = F.col("s.source").eqNullSafe(F.col("w.source"))
        sources = sources.alias("s").join(weights.alias("w"), named, "left").select("s.*", F.col("weight").cast("double"))
    plan = stored(repetition_plan(sized, fill_targets(stored(sources, "mix-sources"), max_epochs)), "mix-plan")
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("from"), size, draw(id_column, seed).alias("draw"))
    times = F.col("whole") + F.coalesce(F.col("draw") <= F.col("cut"), F.lit(False)).cast("int")
    return rows.join(plan, F.col("from").eqNullSafe(F.col("source")), "left").select(
        "row", "size", "source_size", "target", F.least(times, F.lit(max_epochs)).alias("times")
    )


def repeat_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it, columns unchanged."""
    taken = mix_sources(docs, **options).where("times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    taken = (F.col("size") * F.col("times")).alias("taken")
    return mix_sources(docs).select("row.doc_id", "size", "source_size", "target", taken)
