"""Continuous station ingest: each arriving reading added once, contradictions quarantined.

Every micro-batch is applied with :func:`agroclim.operators.arrivals.apply_arrivals`
against the observations already held.  Exactly-once across restarts:

1. the batch's added rows (numbered after the largest held id) and its
   quarantined lines are written to ``batch_id=<n>`` folders, replaced
   whole on a retry, and computed only while that folder is incomplete --
   so a retry never re-judges rows it had already added;
2. their ids are reserved first, so no other load can take them; the rows are
   then published to the observations table, skipping ids already there;
3. optionally the yearly summary's running sums are advanced by all rows
   stored since the previous batch, whoever loaded them, and written for this
   batch; if the table was replaced meanwhile, they are summed afresh.  Then the
   summary table is replaced.

Spark's checkpoint records which files each batch read, so a restarted
query neither skips nor repeats a file.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agroclim import schemas
from agroclim.functions.calendar import year_of
from agroclim.operators import clean
from agroclim.operators.arrivals import apply_arrivals
from agroclim.operators.ids import largest_id, stored_largest_id, with_dense_ids
from agroclim.plans.pipeline import STATIONS, append_rows, prune_to_batch_partitions
from agroclim.plans.sql_views import PARSED_STATION_LINES_SQL, with_views
from agroclim.session import checkpoint_root
from agroclim.sources.store import TableStore
from agroclim.streaming.common import BatchFolders, line_stream, not_published, run_to_end

OBSERVATIONS = "station_obs"
LIVE_SUMMARY = "year_summaries_live"
ADDED = "station_stream_added"
QUARANTINED = "station_stream_quarantine"
SUMS = "summary_sums"

_SUM_COLUMNS = ["n_max", "sum_max", "n_min", "sum_min", "n_precipitation", "sum_precipitation"]


def yearly_sums(obs: DataFrame) -> DataFrame:
    """Per year: counts and sums of each measure -- the mergeable state of the yearly summary -- and the largest id among them."""
    return obs.groupBy(year_of("date").alias("year")).agg(
        F.count("max_temp").alias("n_max"),
        F.sum("max_temp").alias("sum_max"),
        F.count("min_temp").alias("n_min"),
        F.sum("min_temp").alias("sum_min"),
        F.count("precipitation").alias("n_precipitation"),
        F.sum("precipitation").alias("sum_precipitation"),
        F.max("id").alias("largest"),
    )


def merge_sums(a: DataFrame, b: DataFrame) -> DataFrame:
    """Add two yearly-sum tables (one row per year each, NULL year included)."""
    return a.unionByName(b).groupBy("year").agg(*[F.sum(c).alias(c) for c in _SUM_COLUMNS], F.max("largest").alias("largest"))


def summary_from_sums(sums: DataFrame) -> DataFrame:
    """The yearly summary (degrees C, cm) from yearly sums; a measure with no value is NULL."""
    return sums.select(
        "year",
        F.when(F.col("n_max") > 0, F.col("sum_max") / F.col("n_max") / 10).alias("avg_max_temp"),
        F.when(F.col("n_min") > 0, F.col("sum_min") / F.col("n_min") / 10).alias("avg_min_temp"),
        F.when(F.col("n_precipitation") > 0, F.col("sum_precipitation") / 100).alias("total_precipitation"),
    )


class StationIngest:
    """The per-batch work of the station stream, bound to a store and an output folder."""

    def __init__(self, store: TableStore, output_root: str, maintain_summary: bool = True):
        self.store = store
        self.spark = store.spark
        self.out = BatchFolders(self.spark, output_root)
        self.maintain_summary = maintain_summary

    def prepare(self) -> None:
        checkpoint_root(self.spark)
        if self.maintain_summary and not self.out.complete(SUMS, "initial"):
            self._write_sums("initial", None)
            # The sums have seen every id, so batches needn't search the stored ones again.
            self.store.note_id_mark(OBSERVATIONS, largest_id(self.out.read(SUMS, "initial"), "largest"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if not self.out.complete(ADDED, batch_id):
            parsed = clean.parse_station_lines(batch, keep=("arrived_at", "file_path", "line_no"))
            parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
            held = prune_to_batch_partitions(self.store.read(OBSERVATIONS), STATIONS, parsed)
            outcome = apply_arrivals(held, parsed, keep=True)
            after = stored_largest_id(self.store, OBSERVATIONS)
            numbered = with_dense_ids(outcome.added, after).select(*schemas.STORED_OBSERVATION_COLUMNS)
            self.store.note_id_mark(OBSERVATIONS, after + numbered.count())
            self.out.write(QUARANTINED, batch_id, outcome.quarantined)
            self.out.write(ADDED, batch_id, numbered)
            outcome.release()
            parsed.unpersist()
        added = self.out.read(ADDED, batch_id)
        held = self.store.read(OBSERVATIONS)
        fresh = not_published(added, held)
        if not fresh.isEmpty():
            append_rows(self.store, STATIONS, held, fresh)
        if self.maintain_summary:
            self._advance_summary(batch_id)

    def _write_sums(self, batch_id: int | str, previous: DataFrame | None) -> None:
        """Write the sums over all stored rows, reading only those added since ``previous`` where possible.

        Beside the sums stand the snapshot and, per year, the largest id they cover, found in the same pass.
        """
        snapshot = self.store.current_path(OBSERVATIONS)
        held = self.store.read(OBSERVATIONS)
        covered = previous.agg(F.first("snapshot").alias("snapshot"), F.max("largest").alias("largest")).first() if previous is not None else None
        if covered is not None and covered["snapshot"] == snapshot:
            sums = merge_sums(previous.drop("snapshot"), yearly_sums(held.where(F.col("id") > covered["largest"])))
        else:
            sums = yearly_sums(held)
        self.out.write(SUMS, batch_id, sums.withColumn("snapshot", F.lit(snapshot)))

    def _advance_summary(self, batch_id: int) -> None:
        if not self.out.complete(SUMS, batch_id):
            # The latest running sums before this batch (the initial sums before the first batch).
            previous = next((b for b in range(batch_id - 1, -1, -1) if self.out.complete(SUMS, b)), "initial")
            self._write_sums(batch_id, self.out.read(SUMS, previous))
        self.store.replace(LIVE_SUMMARY, summary_from_sums(self.out.read(SUMS, batch_id)))

    def added_rows(self) -> DataFrame:
        """Every row the stream has added so far, with its id."""
        return self.out.read_all(ADDED, schema=schemas.STORED_OBSERVATION)

    def quarantined_lines(self) -> DataFrame:
        """Every line the stream has set aside, with its reading, file, line number and arrival."""
        schema = T.StructType(
            list(schemas.OBSERVATION.fields)
            + [
                T.StructField("file_path", T.StringType()),
                T.StructField("line_no", T.IntegerType()),
                T.StructField("arrived_at", T.TimestampType()),
            ]
        )
        return self.out.read_all(QUARANTINED, schema=schema)

    def summary(self) -> DataFrame:
        return self.store.read(LIVE_SUMMARY) if self.store.exists(LIVE_SUMMARY) else summary_from_sums(
            self.out.read(SUMS, "initial")
        )


def start_station_stream(
    spark: SparkSession,
    source: str,
    ingest: StationIngest,
    checkpoint_location: str,
    *,
    source_format: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the station stream over ``source``; returns the StreamingQuery."""
    ingest.prepare()
    writer = (
        line_stream(spark, source, source_format, max_files_per_trigger)
        .writeStream.foreachBatch(ingest)
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def _run(spark: SparkSession, folder: str, maintain_summary: bool) -> StationIngest:
    from agroclim.plans.loads import open_store
    from agroclim.session import scratch_folder
    from agroclim.sources.tables import table_glob

    store = open_store(spark, folder, tables=(OBSERVATIONS,))
    ingest = StationIngest(store, scratch_folder(spark, "station-stream"), maintain_summary)
    query = start_station_stream(
        spark, table_glob(folder, "station_lines"), ingest, scratch_folder(spark, "station-stream-checkpoint")
    )
    run_to_end(query)
    return ingest


def stream_station_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the station lines of ``folder`` into its observations; returns the rows added."""
    ingest = _run(spark, folder, maintain_summary=False)
    return ingest.added_rows().select("station_code", "date", *schemas.MEASURES)


def stream_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the station lines and keep the yearly summary current; returns the final summary."""
    ingest = _run(spark, folder, maintain_summary=True)
    return ingest.summary().select(*schemas.SUMMARY_COLUMNS)


# Check SQL: the closed form of the arrival rules over the whole delivery history.
_OBS5 = "station_code, date, max_temp, min_temp, precipitation"
_ARRIVAL_VIEWS = dict(
    parsed=PARSED_STATION_LINES_SQL,
    readings=f"SELECT DISTINCT {_OBS5}, arrived_at FROM parsed WHERE date IS NOT NULL",
    per_arrival="SELECT station_code, date, arrived_at, count(*) AS n FROM readings GROUP BY ALL",
    win="SELECT station_code, date, min(arrived_at) AS won_at FROM per_arrival WHERE n = 1 GROUP BY ALL",
    added_dated=f"""SELECT DISTINCT r.station_code, r.date, r.max_temp, r.min_temp, r.precipitation
                    FROM readings r JOIN win w
                      ON r.station_code = w.station_code AND r.date = w.date AND r.arrived_at = w.won_at
                    WHERE NOT EXISTS (SELECT 1 FROM station_obs h
                                      WHERE h.station_code = r.station_code AND h.date = r.date)""",
    added_undated=f"""SELECT DISTINCT {_OBS5} FROM parsed WHERE date IS NULL
                      EXCEPT SELECT {_OBS5} FROM station_obs WHERE date IS NULL""",
    added=f"SELECT {_OBS5} FROM added_dated UNION ALL SELECT {_OBS5} FROM added_undated",
)

STREAM_STATION_FILES_SQL = with_views(f"SELECT {_OBS5} FROM added", **_ARRIVAL_VIEWS)

STREAM_YEAR_SUMMARY_SQL = with_views(
    """SELECT CAST(year(date) AS INTEGER) AS year, avg(max_temp) / 10 AS avg_max_temp,
              avg(min_temp) / 10 AS avg_min_temp, CAST(sum(precipitation) AS DOUBLE) / 100 AS total_precipitation
       FROM everything GROUP BY 1""",
    **_ARRIVAL_VIEWS,
    everything=f"SELECT {_OBS5} FROM station_obs UNION ALL SELECT {_OBS5} FROM added",
)
