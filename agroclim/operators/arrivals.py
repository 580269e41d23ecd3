"""Applying deliveries in arrival order to a table of held observations.

Rules, per station-day key (non-NULL date):

* a row equal to a held row (all five columns, NULL equal to NULL) is skipped;
* a row whose key is held with other values is quarantined;
* for a key not held yet, the first arrival (one ``arrived_at``) that gives it
  exactly one reading adds that reading; arrivals before it -- which gave
  several different readings at once -- are quarantined, and later ones are
  skipped when equal to the added reading and quarantined otherwise.

NULL-date rows never conflict: each one not held is added once.

The rules are written in closed form over the arrival groups, so applying a
set of arrivals at once gives the same result as applying them one by one:
a stream's result does not depend on how arrivals are batched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agroclim import schemas
from agroclim.operators import diff
from agroclim.operators.sizing import broadcast_if_small

KEY = diff.OBSERVATION_KEY
MEASURES = schemas.MEASURES


@dataclass
class Arrivals:
    """Outcome of applying arrivals: rows to add and lines to quarantine."""

    added: DataFrame
    quarantined: DataFrame
    judged: DataFrame | None = None

    def release(self) -> None:
        """Drop the readings persisted by ``apply_arrivals(..., keep=True)``."""
        if self.judged is not None:
            self.judged.unpersist()
            self.judged = None


def apply_arrivals(held: DataFrame, parsed: DataFrame, keep: bool = False) -> Arrivals:
    """Split parsed arriving rows into the rows to add and the lines to quarantine.

    With ``keep=True`` the judged readings are persisted, so both outputs are
    computed from one pass; call ``release()`` on the result after use.

    ``parsed`` holds parsed station rows with ``arrived_at``, ``file_path`` and
    ``line_no``.  Added rows have the five observation columns; quarantined
    lines keep the five columns plus file_path, line_no and arrived_at.

    Plan: arriving lines are first collapsed to distinct readings per arrival
    (map-side, so repeated copies cost nothing downstream).  The held rows
    sharing a station-day with them are fetched with a size-checked broadcast
    of the batch's keys, taken from the lines themselves: repeats don't matter
    there, and finding distinct readings again would.  Both are then hash-partitioned once by station-day,
    and every decision -- key held, row held, readings per arrival, winning
    arrival -- is a window over that same partitioning, bounded by the
    number of versions of one station-day.
    """
    dated = parsed.where(F.col("date").isNotNull())
    readings = dated.select(*KEY, "arrived_at", *MEASURES).distinct()
    touched = diff.stored_rows_touching(held.where(F.col("date").isNotNull()), dated, KEY)

    both = readings.select(*KEY, "arrived_at", *MEASURES, F.lit(False).alias("is_held")).unionByName(
        touched.select(*KEY, F.lit(None).cast("timestamp").alias("arrived_at"), *MEASURES, F.lit(True).alias("is_held"))
    ).repartition(*KEY)

    per_key = Window.partitionBy(*KEY)
    per_row = Window.partitionBy(*KEY, *MEASURES)
    per_arrival = Window.partitionBy(*KEY, "arrived_at")
    flagged = both.select(
        "*",
        F.max("is_held").over(per_key).alias("key_held"),
        F.max("is_held").over(per_row).alias("row_held"),
        F.count(F.lit(1)).over(per_arrival).alias("n_readings"),
    )
    single = ~F.col("is_held") & (F.col("n_readings") == 1)
    with_winner = flagged.select(
        "*", F.min(F.when(single, F.col("arrived_at"))).over(per_key).alias("won_at")
    )
    winner_value = F.first(
        F.when(F.col("arrived_at") == F.col("won_at"), F.struct(*MEASURES)), ignorenulls=True
    ).over(per_key)
    judged = with_winner.select("*", winner_value.alias("won")).where(~F.col("is_held"))

    measures_equal = None
    for m in MEASURES:
        c = F.col(m).eqNullSafe(F.col(f"won.{m}"))
        measures_equal = c if measures_equal is None else measures_equal & c
    verdict = (
        F.when(F.col("row_held"), F.lit("skip"))
        .when(F.col("key_held"), F.lit("quarantine"))
        .when(F.col("won_at").isNull(), F.lit("quarantine"))
        .when(F.col("arrived_at") < F.col("won_at"), F.lit("quarantine"))
        .when(F.col("arrived_at") == F.col("won_at"), F.lit("add"))
        .when(measures_equal, F.lit("skip"))
        .otherwise(F.lit("quarantine"))
    )
    judged = judged.withColumn("verdict", verdict)
    if keep:
        judged = judged.persist(StorageLevel.MEMORY_AND_DISK)

    added_dated = judged.where(F.col("verdict") == "add").select(*schemas.OBSERVATION_COLUMNS)
    added_undated = diff.rows_not_stored(
        parsed.where(F.col("date").isNull()), held.where(F.col("date").isNull()), schemas.OBSERVATION_COLUMNS
    )
    added = added_dated.unionByName(added_undated)

    bad = broadcast_if_small(judged.where(F.col("verdict") == "quarantine").select(*KEY, "arrived_at", *MEASURES))
    cond = (dated["station_code"] == bad["station_code"]) & (dated["date"] == bad["date"]) & (
        dated["arrived_at"] == bad["arrived_at"]
    )
    for m in MEASURES:
        cond = cond & dated[m].eqNullSafe(bad[m])
    quarantined = dated.join(bad, cond, "left_semi").select(*schemas.OBSERVATION_COLUMNS, "file_path", "line_no", "arrived_at")
    return Arrivals(added, quarantined, judged if keep else None)

