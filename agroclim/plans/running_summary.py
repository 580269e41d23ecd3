"""The yearly weather summary, kept current from row changes instead of the whole table.

Beside the observations stands a table of whole-number sums and counts, one row
per year.  When readings are corrected, deleted or added, the old values are
subtracted and the new ones added, so rounding errors can't build up and
unchanged years are neither read nor altered.

The sums note up to which snapshot and id of the observations they go.  A run
that stopped half-way is thus made up for by the next one, and nothing counts
twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclim import schemas
from agroclim.functions.calendar import year_of
from agroclim.operators.ids import largest_id
from agroclim.plans.loads import (
    OBSERVATIONS,
    UPSERT_STATION_FILES_SQL,
    delete_empty,
    open_store,
    partition_by_year,
    upsert_observations,
)
from agroclim.sources.store import TableStore
from agroclim.sources.tables import read_table

SUMS = "year_summary_sums"
_SUMMED = ["readings", *[f"{kind}_{m}" for m in schemas.MEASURES for kind in ("n", "sum")]]


def yearly_sums(rows: DataFrame, sign: Column | None = None) -> DataFrame:
    """Per year: number of readings, and number and sum of each measure's values; ``sign`` is 1 or -1 for each row."""
    sign = F.lit(1) if sign is None else sign
    sums = {"readings": sign}
    for m in schemas.MEASURES:
        sums |= {f"n_{m}": F.when(F.col(m).isNotNull(), sign), f"sum_{m}": F.col(m) * sign}
    return rows.groupBy(year_of("date").alias("year")).agg(
        *[F.coalesce(F.sum(v.cast("long")), F.lit(0).cast("long")).alias(name) for name, v in sums.items()]
    )


def sums_of_changes(changes: DataFrame) -> DataFrame:
    """What ``changes`` (before, after) add to the yearly sums."""
    sides = F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("row")), F.struct(F.lit(1).alias("sign"), F.col("after").alias("row")))
    return yearly_sums(changes.select(F.inline(sides)).where("row IS NOT NULL").select("sign", "row.*"), F.col("sign"))


def update_summary(store: TableStore) -> None:
    """Bring the yearly sums up to the present state of the observations.

    Read are the changes kept with the snapshots since the last update, and rows
    appended meanwhile, which have higher ids.  Where a snapshot came without
    changes, as after a new layout, all sums are computed afresh.
    """
    current = store.versions(OBSERVATIONS)[-1]
    covered = store.read(SUMS).select("covers", "largest").first() if store.exists(SUMS) else None
    later = [v for v in store.versions(OBSERVATIONS) if covered and v > covered["covers"]]
    steps = {v: store.changes(OBSERVATIONS, v) for v in later}
    if covered is None or None in steps.values():
        rows = store.read(OBSERVATIONS)
        sums, largest = yearly_sums(rows).withColumn("changed_in", F.lit(current)), largest_id(rows)
    else:
        largest, parts = covered["largest"], []
        for version in [covered["covers"], *later]:
            if version in steps:
                parts.append(sums_of_changes(steps[version]))
                largest = max(largest, steps[version].agg(F.max("after.id")).first()[0] or 0)
            appended = store.read(OBSERVATIONS, version=version).where(F.col("id") > largest)
            parts.append(yearly_sums(appended))
            largest = max(largest, largest_id(appended))
        if not later and largest == covered["largest"]:
            return
        changed = reduce(DataFrame.unionByName, parts).withColumn("changed_in", F.lit(current))
        changed = changed.where(reduce(Column.__or__, [F.col(c) != 0 for c in _SUMMED]))
        held = store.read(SUMS).select("year", *_SUMMED, "changed_in")
        sums = held.unionByName(changed).groupBy("year").agg(*[F.sum(c).alias(c) for c in _SUMMED], F.max("changed_in").alias("changed_in"))
        sums = sums.where("readings > 0")
    store.replace(SUMS, sums.withColumns({"covers": F.lit(current), "largest": F.lit(largest).cast("long")}))


def held_summary(store: TableStore) -> DataFrame:
    """year, the summary's measures, and readings, from the yearly sums."""
    return store.read(SUMS).select(
        "year",
        (F.try_divide("sum_max_temp", "n_max_temp") / 10).alias("avg_max_temp"),
        (F.try_divide("sum_min_temp", "n_min_temp") / 10).alias("avg_min_temp"),
        F.when(F.col("n_precipitation") > 0, F.col("sum_precipitation") / 100).alias("total_precipitation"),
        "readings",
    )


def correct_year_summary(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """The yearly summary after the station files were applied as corrections and empty readings deleted."""
    store = open_store(spark, folder, store_root, (OBSERVATIONS,))
    if store.partition_columns(OBSERVATIONS) != ["year"]:
        partition_by_year(store)
    update_summary(store)
    upsert_observations(store, read_table(spark, folder, "station_lines"))
    update_summary(store)
    delete_empty(store)
    update_summary(store)
    return held_summary(store)


CORRECT_YEAR_SUMMARY_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, avg(max_temp) / 10 AS avg_max_temp, avg(min_temp) / 10 AS avg_min_temp,
       CAST(sum(precipitation) AS DOUBLE) / 100 AS total_precipitation, count(*) AS readings
FROM ({UPSERT_STATION_FILES_SQL}) corrected
WHERE max_temp IS NOT NULL OR min_temp IS NOT NULL OR precipitation IS NOT NULL
GROUP BY 1
"""
