"""Loading jobs: delivered files into stored tables, the yearly summary refresh, and table maintenance.

Each job works on a :class:`~agroclim.sources.store.TableStore` holding the
tables ``station_obs``, ``crop_yields`` and ``year_summaries`` (plus review
tables it writes: ``station_load_conflicts`` and ``station_line_quarantine``).
The ``(spark, folder)`` entry points seed a store from a folder of tables
(``<folder>/<table>.parquet`` is read in place as the first snapshot) and run
the job there, so the input folder is never written.

Loads are idempotent by construction: new rows are found by comparing the
batch with what is stored, so a rerun -- or a restart after a stop, even one
that left part of an append behind -- adds no row twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agroclim import schemas
from agroclim.functions.calendar import year_of
from agroclim.operators import clean, diff, summaries, yields
from agroclim.operators.corrections import correction_preview, latest_deliveries, reading_versions
from agroclim.operators.ids import largest_id, stored_largest_id, with_dense_ids
from agroclim.operators.sizing import broadcast_if_small
from agroclim.plans.pipeline import (
    STATIONS,
    LoadReport,
    in_partitions,
    load_dataset,
    prune_to_batch_partitions,
    with_partition_columns,
)
from agroclim.plans.pipeline import YIELDS as YIELDS_DATASET
from agroclim.plans.sql_views import (
    PARSED_STATION_LINES_SQL,
    PARSED_YIELD_LINES_SQL,
    YEARLY_SUMMARY_OF_STORED_SQL,
    with_views,
)
from agroclim.session import checkpoint_root, scratch_folder
from agroclim.sources.store import TableStore
from agroclim.sources.tables import read_table, table_path

OBSERVATIONS = "station_obs"
YIELDS = "crop_yields"
SUMMARY = "year_summaries"
REFRESHES = "year_summary_refreshes"
CONFLICTS = STATIONS.conflicts_table
QUARANTINE = STATIONS.bad_lines_table
HISTORY = "observation_history"

_SEEDED = (OBSERVATIONS, YIELDS, SUMMARY)


def open_store(spark: SparkSession, folder: str, store_root: str | None = None,
               tables: tuple[str, ...] = _SEEDED) -> TableStore:
    """A store at ``store_root`` (a fresh folder under the checkpoint root when omitted).

    Of ``tables``, those the store does not hold yet start from the files in ``folder``.
    """
    store = TableStore(spark, store_root or scratch_folder(spark, "store"))
    for name in tables:
        store.start_from(name, table_path(folder, name))
    return store


# --------------------------------------------------------------------------- observations


def load_observations(store: TableStore, lines: DataFrame) -> LoadReport:
    """Load station lines into ``station_obs``, refusing the whole batch on any conflicting station-day.

    Conflicting keys go to ``station_load_conflicts``; lines that cannot be
    read go to ``station_line_quarantine`` (their rows are still loaded with
    NULLs).  See :mod:`agroclim.plans.pipeline` for the steps.
    """
    return load_dataset(store, STATIONS, lines)


STATION_LOAD_SCHEMA = T.StructType(
    [
        T.StructField("offered", T.LongType()),
        T.StructField("new_rows", T.LongType()),
        T.StructField("conflicts", T.LongType()),
        T.StructField("loaded", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def load_station_files(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Load the station lines of ``folder`` into the observations table; one report row."""
    store = open_store(spark, folder, store_root, (OBSERVATIONS,))
    r = load_observations(store, read_table(spark, folder, "station_lines"))
    return spark.createDataFrame([(r.offered, r.new_rows, r.conflicts, r.loaded, r.status)], STATION_LOAD_SCHEMA)


# --------------------------------------------------------------------------- yields


def load_yields(store: TableStore, lines: DataFrame) -> LoadReport:
    """Append the yield rows not stored yet (all four columns, NULL equal to NULL) with fresh ids.

    The yield table has no key: a revised figure is a new row beside the old one.
    """
    return load_dataset(store, YIELDS_DATASET, lines)


YIELD_LOAD_SCHEMA = T.StructType([T.StructField("offered", T.LongType()), T.StructField("loaded", T.LongType())])


def load_yield_files(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Load the yield lines of ``folder`` into the yield table; one report row."""
    store = open_store(spark, folder, store_root, (YIELDS,))
    r = load_yields(store, read_table(spark, folder, "yield_lines"))
    return spark.createDataFrame([(r.offered, r.loaded)], YIELD_LOAD_SCHEMA)


# --------------------------------------------------------------------------- summary


@dataclass
class SummaryRefresh:
    adds: int
    updates: int
    written: bool


def upsert_counts(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Fresh summary rows flagged ``matched`` when the stored summary has their year (NULL matches NULL)."""
    # A year stored more than once counts once and keeps its smallest id.
    stored_years = stored.groupBy(F.col("year").alias("_y")).agg(F.min("id").alias("_id"))
    return fresh.join(stored_years, fresh["year"].eqNullSafe(stored_years["_y"]), "left").select(
        *fresh.columns, F.col("_id").alias("stored_id"), F.col("_id").isNotNull().alias("matched")
    )


def refresh_summary(store: TableStore) -> SummaryRefresh:
    """Recompute the yearly summary from stored observations and upsert it in one replacement.

    Matched years (NULL year included) take the fresh values -- a fresh NULL
    replaces an old value -- and keep their id; new years get fresh ids; years
    without fresh rows stay.  The years added and updated are recorded in the
    table ``year_summary_refreshes``.  With no observations nothing is written.
    """
    obs = store.read(OBSERVATIONS)
    if obs.isEmpty():
        return SummaryRefresh(0, 0, False)
    stored = store.read(SUMMARY)
    # One row per calendar year: small by construction, so it is checkpointed and reused.
    fresh = upsert_counts(summaries.yearly_weather_summary(obs), stored).checkpoint(eager=True)
    counts_frame = fresh.agg(F.count_if(~F.col("matched")).alias("adds"), F.count_if("matched").alias("updates"))
    counts = counts_frame.first()
    kept = stored.join(fresh, stored["year"].eqNullSafe(fresh["year"]), "left_anti").select(*schemas.STORED_SUMMARY_COLUMNS)
    updated = fresh.where("matched").select(F.col("stored_id").alias("id"), *schemas.SUMMARY_COLUMNS)
    added = with_dense_ids(fresh.where(~F.col("matched")).select(*schemas.SUMMARY_COLUMNS), largest_id(stored))
    table = kept.unionByName(updated).unionByName(added.select(*schemas.STORED_SUMMARY_COLUMNS))
    store.replace(SUMMARY, table)
    store.append(REFRESHES, counts_frame.withColumn("refreshed_at", F.current_timestamp()))
    return SummaryRefresh(int(counts["adds"]), int(counts["updates"]), True)


def refresh_year_summary(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Refresh the yearly summary from the stored observations; returns the summary table after the upsert."""
    store = open_store(spark, folder, store_root, (OBSERVATIONS, SUMMARY))
    refresh_summary(store)
    return store.read(SUMMARY).select(*schemas.SUMMARY_COLUMNS)


def summary_upsert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many summary years a refresh would add and how many it would update (nothing is written)."""
    obs = read_table(spark, folder, "station_obs")
    fresh = summaries.yearly_weather_summary(obs)
    flagged = upsert_counts(fresh, read_table(spark, folder, "year_summaries"))
    return flagged.agg(
        F.count_if(~F.col("matched")).cast("long").alias("adds"), F.count_if("matched").cast("long").alias("updates")
    )


SUMMARY_UPSERT_COUNTS_SQL = f"""
WITH fresh AS ({YEARLY_SUMMARY_OF_STORED_SQL})
SELECT count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM year_summaries s WHERE s.year IS NOT DISTINCT FROM f.year)) AS adds,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM year_summaries s WHERE s.year IS NOT DISTINCT FROM f.year)) AS updates
FROM fresh f
"""


# --------------------------------------------------------------------------- commands


LOAD_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("offered", T.LongType()),
        T.StructField("new_rows", T.LongType()),
        T.StructField("loaded", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def load_all(store: TableStore, station_lines: DataFrame, yield_lines: DataFrame) -> tuple[LoadReport, LoadReport | None]:
    """Station load, then yield load; a refused station load skips the yield load."""
    station = load_observations(store, station_lines)
    if station.status != "loaded":
        return station, None
    return station, load_yields(store, yield_lines)


def load_all_sources(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """The load command: station files, then yield files; one report row per dataset."""
    store = open_store(spark, folder, store_root, (OBSERVATIONS, YIELDS))
    station, yl = load_all(
        store, read_table(spark, folder, "station_lines"), read_table(spark, folder, "yield_lines")
    )
    rows = [("observations", station.offered, station.new_rows, station.loaded, station.status)]
    if yl is None:
        rows.append(("yields", None, None, None, "skipped"))
    else:
        rows.append(("yields", yl.offered, yl.loaded, yl.loaded, "loaded"))
    return spark.createDataFrame(rows, LOAD_REPORT_SCHEMA)


REFRESH_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("step", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("offered", T.LongType()),
        T.StructField("added", T.LongType()),
        T.StructField("updated", T.LongType()),
    ]
)


def run_full_refresh(store: TableStore, station_lines: DataFrame, yield_lines: DataFrame) -> list[tuple]:
    """Observations, then yields, then the summary; the first refused step stops the rest."""
    station, yl = load_all(store, station_lines, yield_lines)
    rows = [("observations", station.status, station.offered, station.loaded, None)]
    if yl is None:
        rows += [("yields", "skipped", None, None, None), ("summary", "skipped", None, None, None)]
        return rows
    rows.append(("yields", "loaded", yl.offered, yl.loaded, None))
    refresh = refresh_summary(store)
    rows.append(("summary", "refreshed", None, refresh.adds, refresh.updates))
    return rows


def full_refresh(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Entry point: load station and yield files, then refresh the yearly summary; one row per step."""
    store = open_store(spark, folder, store_root)
    rows = run_full_refresh(
        store, read_table(spark, folder, "station_lines"), read_table(spark, folder, "yield_lines")
    )
    return spark.createDataFrame(rows, REFRESH_REPORT_SCHEMA)


# --------------------------------------------------------------------------- corrections and maintenance


def upsert_observations(store: TableStore, lines: DataFrame) -> None:
    """Apply station lines as corrections: per station-day the latest delivery wins.

    The winner of a station-day is the row with the latest arrival, then the
    greatest file path, then the greatest line number
    (:func:`~agroclim.operators.corrections.latest_deliveries`).  It replaces the
    stored row of that key (keeping its id), even with NULL measures.
    NULL-date rows are added unless already stored.  Only what differs from the
    stored rows is written (:func:`apply_changes`); a rerun changes nothing.
    """
    checkpoint_root(store.spark)
    stored, columns = store.read(OBSERVATIONS), schemas.STORED_OBSERVATION_COLUMNS
    # Parsed once, read by the winners and the NULL-date branch.
    parsed = clean.parse_station_lines(lines, keep=("arrived_at", "file_path", "line_no")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    winners = latest_deliveries(parsed).select(*diff.OBSERVATION_KEY, F.struct(*schemas.MEASURES).alias("won"))
    held = prune_to_batch_partitions(stored, STATIONS, parsed)
    # Of several rows stored for a station-day, the one with the smallest id takes the reading and the others go.
    first = F.col("id").eqNullSafe(F.min("id").over(Window.partitionBy(*diff.OBSERVATION_KEY)))
    matched = winners.join(held.where(F.col("date").isNotNull()), diff.OBSERVATION_KEY, "left").withColumn("first", first)
    before = F.when(F.col("id").isNotNull(), F.struct(*columns))
    corrected = F.when(F.col("first"), F.struct("id", *diff.OBSERVATION_KEY, "won.*"))
    # One join finds both the rows to correct and the days not stored yet, which have no id so far.
    decided = matched.select(before.alias("before"), corrected.alias("after"))
    decided = decided.where(~F.col("before").eqNullSafe(F.col("after"))).checkpoint(eager=True)
    updates = decided.where("before IS NOT NULL")
    fresh = decided.where("before IS NULL").select("after.*").drop("id")
    undated = diff.rows_not_stored(
        parsed.where(F.col("date").isNull()), held.where(F.col("date").isNull()), schemas.OBSERVATION_COLUMNS
    )
    numbered = with_dense_ids(fresh.unionByName(undated), stored_largest_id(store, OBSERVATIONS))
    added = numbered.select(F.lit(None).cast(updates.schema["before"].dataType).alias("before"), F.struct(*columns).alias("after"))
    apply_changes(store, OBSERVATIONS, updates.unionByName(added))
    parsed.unpersist()


def apply_changes(store: TableStore, table: str, changes: DataFrame) -> None:
    """Carry out ``changes`` and keep them with the new snapshot; without any, nothing is written.

    ``before`` and ``after`` are the row as it was and as it will be, NULL for
    an added or a deleted row.  Rows are found by id.  In observations
    partitioned by year, only the changed years are read and written.
    """
    changes = changes.checkpoint(eager=True)
    if changes.isEmpty():
        return
    stored = store.read(table)
    gone = changes.where("before IS NOT NULL").select("before.id")
    added = changes.where("after IS NOT NULL").select("after.*")
    if store.partition_columns(table) == ["year"] and "date" in stored.columns:
        sides = changes.select(F.explode(F.array("before", "after")).alias("row")).where("row IS NOT NULL")
        years = [r[0] for r in sides.select(year_of("row.date")).distinct().collect()]
        others = stored.where(in_partitions("year", years)).join(broadcast_if_small(gone), "id", "left_anti")
        store.replace_partitions(table, others.unionByName(added.withColumn("year", year_of("date"))), years, changes)
    else:
        others = stored.join(broadcast_if_small(gone), "id", "left_anti")
        store.replace(table, others.unionByName(with_partition_columns(STATIONS, stored, added)), changes=changes)


def upsert_station_files(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Apply the station files as corrections and return the observations table after the merge."""
    store = open_store(spark, folder, store_root, (OBSERVATIONS,))
    upsert_observations(store, read_table(spark, folder, "station_lines"))
    return store.read(OBSERVATIONS).select("station_code", "date", *schemas.MEASURES)


def station_correction_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Station-days that applying the station files as corrections would change, before it runs."""
    parsed = clean.parse_station_lines(
        read_table(spark, folder, "station_lines"), keep=("arrived_at", "file_path", "line_no")
    )
    return correction_preview(parsed, read_table(spark, folder, "station_obs"))


STATION_CORRECTION_PREVIEW_SQL = with_views(
    """SELECT w.station_code, w.date, CASE WHEN s.n IS NULL THEN 'new' ELSE 'corrected' END AS status,
              s.max_temp AS stored_max_temp, s.min_temp AS stored_min_temp, s.precipitation AS stored_precipitation,
              w.max_temp AS new_max_temp, w.min_temp AS new_min_temp, w.precipitation AS new_precipitation,
              w.file_path, w.line_no, w.arrived_at
       FROM w LEFT JOIN s ON w.station_code = s.station_code AND w.date = s.date
       WHERE s.n IS NULL OR s.n > 1 OR w.max_temp IS DISTINCT FROM s.max_temp
          OR w.min_temp IS DISTINCT FROM s.min_temp OR w.precipitation IS DISTINCT FROM s.precipitation""",
    parsed=PARSED_STATION_LINES_SQL,
    w="""SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_code, date
                 ORDER BY arrived_at DESC, file_path DESC, line_no DESC) AS rn FROM parsed WHERE date IS NOT NULL)
          WHERE rn = 1""",
    s="""SELECT station_code, date, count(*) AS n, arg_min_null(max_temp, id) AS max_temp, arg_min_null(min_temp, id) AS min_temp,
                arg_min_null(precipitation, id) AS precipitation
         FROM station_obs WHERE date IS NOT NULL GROUP BY station_code, date""",
)


def observation_history(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Every version of each station-day's reading with the time it held, written as a table and read back."""
    parsed = clean.parse_station_lines(
        read_table(spark, folder, "station_lines"), keep=("arrived_at", "file_path", "line_no")
    )
    store = TableStore(spark, store_root or scratch_folder(spark, "store"))
    store.replace(HISTORY, reading_versions(parsed, read_table(spark, folder, "station_obs")))
    return store.read(HISTORY)


OBSERVATION_HISTORY_SQL = with_views(
    """SELECT station_code, date, CAST(row_number() OVER w AS INTEGER) AS version, arrived_at AS valid_from,
              lead(arrived_at) OVER w AS valid_to, max_temp, min_temp, precipitation
       FROM changed WHERE is_new WINDOW w AS (PARTITION BY station_code, date ORDER BY arrived_at NULLS FIRST)""",
    parsed=PARSED_STATION_LINES_SQL,
    known="""SELECT * FROM (SELECT station_code, date, arrived_at, max_temp, min_temp, precipitation FROM parsed WHERE date IS NOT NULL
                 QUALIFY row_number() OVER (PARTITION BY station_code, date, arrived_at ORDER BY file_path DESC, line_no DESC) = 1)
             UNION ALL
             SELECT * FROM (SELECT station_code, date, NULL, max_temp, min_temp, precipitation FROM station_obs WHERE date IS NOT NULL
                 QUALIFY row_number() OVER (PARTITION BY station_code, date ORDER BY id DESC) = 1)""",
    changed="""SELECT *, row_number() OVER w = 1 OR lag(max_temp) OVER w IS DISTINCT FROM max_temp
                     OR lag(min_temp) OVER w IS DISTINCT FROM min_temp OR lag(precipitation) OVER w IS DISTINCT FROM precipitation AS is_new
               FROM known WINDOW w AS (PARTITION BY station_code, date ORDER BY arrived_at NULLS FIRST)""",
)


def delete_rows(store: TableStore, table: str, predicate) -> None:
    """Bulk delete: drop the rows of ``table`` for which ``predicate`` is true (NULL keeps the row)."""
    hit = _rows_of(store, table).where(predicate)
    before = F.struct("*")
    apply_changes(store, table, hit.select(before.alias("before"), F.when(F.lit(False), before).alias("after")))


def update_rows(store: TableStore, table: str, predicate, assignments: dict) -> None:
    """Bulk update: where ``predicate`` is true, set the columns in ``assignments``; other rows stay.

    Every assignment sees the row's old values, as in SQL ``UPDATE ... SET``.
    """
    rows = _rows_of(store, table)
    after = F.struct(*[assignments.get(c, F.col(c)).cast(rows.schema[c].dataType).alias(c) for c in rows.columns])
    changes = rows.where(predicate).select(F.struct("*").alias("before"), after.alias("after"))
    apply_changes(store, table, changes.where(~F.col("before").eqNullSafe(F.col("after"))))


def _rows_of(store: TableStore, table: str) -> DataFrame:
    """The rows of ``table`` without the columns that its folders are named for, which follow from the others."""
    return store.read(table).drop(*store.partition_columns(table))


def delete_empty(store: TableStore) -> None:
    """Bulk delete: drop stored observations with no measurement at all."""
    no_measure = F.col("max_temp").isNull() & F.col("min_temp").isNull() & F.col("precipitation").isNull()
    delete_rows(store, OBSERVATIONS, no_measure)


def delete_empty_readings(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Delete stored observations that carry no measurement; returns the table after the delete."""
    store = open_store(spark, folder, store_root, (OBSERVATIONS,))
    delete_empty(store)
    return store.read(OBSERVATIONS).select(*schemas.STORED_OBSERVATION_COLUMNS)


DELETE_EMPTY_READINGS_SQL = """
SELECT * FROM station_obs WHERE max_temp IS NOT NULL OR min_temp IS NOT NULL OR precipitation IS NOT NULL
"""


def blank_inverted(store: TableStore) -> None:
    """Bulk update: where the minimum exceeds the maximum, set both temperatures to NULL."""
    null_int = F.lit(None).cast("int")
    update_rows(store, OBSERVATIONS, F.col("min_temp") > F.col("max_temp"), {"max_temp": null_int, "min_temp": null_int})


def null_inverted_temperatures(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Blank out both temperatures of readings whose minimum exceeds their maximum; returns the table."""
    store = open_store(spark, folder, store_root, (OBSERVATIONS,))
    blank_inverted(store)
    return store.read(OBSERVATIONS).select(*schemas.STORED_OBSERVATION_COLUMNS)


NULL_INVERTED_TEMPERATURES_SQL = """
SELECT id, station_code, date,
       CASE WHEN min_temp > max_temp THEN NULL ELSE max_temp END AS max_temp,
       CASE WHEN min_temp > max_temp THEN NULL ELSE min_temp END AS min_temp,
       precipitation
FROM station_obs
"""


def partition_by_year(store: TableStore) -> None:
    """Rewrite the observations table partitioned by calendar year (NULL dates in the NULL-year part).

    Year and day queries then read only their partition.  Rows are
    range-partitioned by (year, station, day) -- a year is spread over many
    tasks, yet each task covers a narrow range and writes few files -- and
    sorted within each file, so Parquet statistics let station and day
    lookups skip row groups.
    """
    obs = store.read(OBSERVATIONS).select(*schemas.STORED_OBSERVATION_COLUMNS)
    order = ["year", "station_code", "date"]
    with_year = obs.withColumn("year", year_of("date")).repartitionByRange(*order).sortWithinPartitions(*order)
    store.replace(OBSERVATIONS, with_year, partition_by=["year"])


def write_observations_by_year(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Write the observations table partitioned by year and read it back, with its year."""
    store = open_store(spark, folder, store_root, (OBSERVATIONS,))
    partition_by_year(store)
    schema = T.StructType(list(schemas.STORED_OBSERVATION.fields) + [T.StructField("year", T.IntegerType())])
    return store.read(OBSERVATIONS, schema=schema)


WRITE_OBSERVATIONS_BY_YEAR_SQL = """
SELECT id, station_code, date, max_temp, min_temp, precipitation, CAST(year(date) AS INTEGER) AS year FROM station_obs
"""


def dedupe_yields(store: TableStore) -> None:
    """Remove exact repeats from the stored yields, keeping the smallest id of each."""
    store.replace(YIELDS, yields.dedupe_stored_yields(store.read(YIELDS)))


def dedupe_stored_yields(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Remove exact repeats from the stored yield table; returns the table after the clean-up."""
    store = open_store(spark, folder, store_root, (YIELDS,))
    dedupe_yields(store)
    return store.read(YIELDS).select(*schemas.STORED_YIELD_COLUMNS)


DEDUPE_STORED_YIELDS_SQL = """
SELECT min(id) AS id, year, crop, k_metric_tons, country FROM crop_yields GROUP BY year, crop, k_metric_tons, country
"""


# --------------------------------------------------------------------------- check SQL


_OBS5 = "date, max_temp, min_temp, precipitation, station_code"

# CTEs shared by the load reports: the distinct batch, its new rows and the conflicting keys.
_STATION_LOAD_VIEWS = dict(
    parsed=PARSED_STATION_LINES_SQL,
    inc=f"SELECT DISTINCT {_OBS5} FROM parsed",
    new_rows=f"SELECT {_OBS5} FROM inc EXCEPT SELECT {_OBS5} FROM station_obs",
    sk="SELECT DISTINCT station_code, date FROM station_obs WHERE date IS NOT NULL",
    nk="SELECT station_code, date, count(*) AS n FROM new_rows WHERE date IS NOT NULL GROUP BY 1, 2",
    conf="SELECT nk.station_code, nk.date FROM nk LEFT JOIN sk ON nk.station_code = sk.station_code AND nk.date = sk.date "
    "WHERE nk.n >= 2 OR sk.date IS NOT NULL",
    st="SELECT (SELECT count(*) FROM inc) AS offered, (SELECT count(*) FROM new_rows) AS new_rows, "
    "(SELECT count(*) FROM conf) AS conflicts",
    yparsed=PARSED_YIELD_LINES_SQL,
    yinc="SELECT DISTINCT year, k_metric_tons, country, crop FROM yparsed",
    ynew="SELECT * FROM yinc EXCEPT SELECT year, k_metric_tons, country, crop FROM crop_yields",
    yl="SELECT (SELECT count(*) FROM yinc) AS offered, (SELECT count(*) FROM ynew) AS loaded",
)

LOAD_STATION_FILES_SQL = with_views(
    """SELECT offered, new_rows, conflicts, CASE WHEN conflicts = 0 THEN new_rows ELSE 0 END AS loaded,
              CASE WHEN conflicts = 0 THEN 'loaded' ELSE 'refused' END AS status FROM st""",
    **_STATION_LOAD_VIEWS,
)

LOAD_YIELD_FILES_SQL = with_views("SELECT offered, loaded FROM yl", **_STATION_LOAD_VIEWS)

LOAD_ALL_SOURCES_SQL = with_views(
    """SELECT 'observations' AS dataset, offered, new_rows, CASE WHEN conflicts = 0 THEN new_rows ELSE 0 END AS loaded,
              CASE WHEN conflicts = 0 THEN 'loaded' ELSE 'refused' END AS status FROM st
       UNION ALL
       SELECT 'yields', CASE WHEN st.conflicts = 0 THEN yl.offered END, CASE WHEN st.conflicts = 0 THEN yl.loaded END,
              CASE WHEN st.conflicts = 0 THEN yl.loaded END, CASE WHEN st.conflicts = 0 THEN 'loaded' ELSE 'skipped' END
       FROM st, yl""",
    **_STATION_LOAD_VIEWS,
)

FULL_REFRESH_SQL = with_views(
    """SELECT 'observations' AS step, CASE WHEN conflicts = 0 THEN 'loaded' ELSE 'refused' END AS status,
              offered, CASE WHEN conflicts = 0 THEN new_rows ELSE 0 END AS added, CAST(NULL AS BIGINT) AS updated FROM st
       UNION ALL
       SELECT 'yields', CASE WHEN st.conflicts = 0 THEN 'loaded' ELSE 'skipped' END,
              CASE WHEN st.conflicts = 0 THEN yl.offered END, CASE WHEN st.conflicts = 0 THEN yl.loaded END, NULL
       FROM st, yl
       UNION ALL
       SELECT 'summary', CASE WHEN st.conflicts = 0 THEN 'refreshed' ELSE 'skipped' END, NULL,
              CASE WHEN st.conflicts = 0 THEN (SELECT count(*) FROM fresh f WHERE NOT EXISTS
                   (SELECT 1 FROM year_summaries s WHERE s.year IS NOT DISTINCT FROM f.year)) END,
              CASE WHEN st.conflicts = 0 THEN (SELECT count(*) FROM fresh f WHERE EXISTS
                   (SELECT 1 FROM year_summaries s WHERE s.year IS NOT DISTINCT FROM f.year)) END
       FROM st""",
    **_STATION_LOAD_VIEWS,
    after=f"SELECT {_OBS5} FROM station_obs UNION ALL SELECT {_OBS5} FROM new_rows",
    fresh="SELECT DISTINCT year(date) AS year FROM after",
)

REFRESH_YEAR_SUMMARY_SQL = f"""
WITH fresh AS ({YEARLY_SUMMARY_OF_STORED_SQL})
SELECT * FROM fresh
UNION ALL
SELECT year, avg_max_temp, avg_min_temp, total_precipitation FROM year_summaries s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.year IS NOT DISTINCT FROM s.year)
"""

UPSERT_STATION_FILES_SQL = with_views(
    """SELECT station_code, date, max_temp, min_temp, precipitation FROM station_obs s
       WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.station_code = s.station_code AND w.date = s.date)
       UNION ALL SELECT station_code, date, max_temp, min_temp, precipitation FROM w
       UNION ALL SELECT station_code, date, max_temp, min_temp, precipitation FROM nd""",
    parsed=PARSED_STATION_LINES_SQL,
    w=f"""SELECT {_OBS5} FROM (SELECT *, row_number() OVER (PARTITION BY station_code, date
                 ORDER BY arrived_at DESC, file_path DESC, line_no DESC) AS rn FROM parsed WHERE date IS NOT NULL)
          WHERE rn = 1""",
    nd=f"SELECT DISTINCT {_OBS5} FROM parsed WHERE date IS NULL EXCEPT SELECT {_OBS5} FROM station_obs",
)
