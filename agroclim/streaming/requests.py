"""Hourly request counts per endpoint over the streaming request log, accepting rows up to two days late.

A tumbling one-hour window on ``requested_at`` with a 48-hour watermark.
Counts are kept in Spark's state store and merged after every micro-batch
into a window table (absolute counts replace older ones, so a retried batch
changes nothing).  A window is marked ``closed`` once the watermark -- the
latest event time seen minus 48 hours -- has passed its end: from then on
it can no longer change, Spark drops its state, and the window is written
once to a log of final counts.  Append mode alone would emit only closed
windows; merging in update mode also keeps the still-open windows of a
finite replay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agroclim import schemas
from agroclim.session import checkpoint_root
from agroclim.sources.store import TableStore
from agroclim.streaming.common import BatchFolders, run_to_end

WINDOWS = "request_window_counts"
LATENESS = "48 hours"
LATENESS_SECONDS = 48 * 3600


def hourly_counts(requests: DataFrame) -> DataFrame:
    """Streaming aggregate: requests per (hour window, endpoint), with a 48-hour watermark."""
    return (
        requests.withWatermark("requested_at", LATENESS)
        .groupBy(F.window("requested_at", "1 hour").alias("w"), "endpoint")
        .agg(F.count(F.lit(1)).alias("requests"), F.max("requested_at").alias("latest"))
    )


EMITTED = "closed_windows"
_KEY = ["window_start", "endpoint"]


class WindowMerge:
    """Merges each micro-batch's updated window counts into the window table.

    Windows that close in a batch -- the watermark (latest event time seen
    minus 48 hours) has passed their end -- are also written once to an
    append-only log of final counts, before the table is replaced: a retried
    batch finds its log entry complete and only replaces the table again.
    """

    def __init__(self, store: TableStore):
        self.store = store
        self.emitted = BatchFolders(store.spark, f"{store.root}/emitted")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        update = batch.select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "endpoint", "requests", "latest"
        )
        current = self.store.read(WINDOWS) if self.store.exists(WINDOWS) else None
        if current is not None:
            keep = current.join(update, _KEY, "left_anti")
            merged = keep.select(*update.columns).unionByName(update)
        else:
            merged = update
        seen = merged.agg(F.unix_micros(F.max("latest"))).first()[0]
        watermark = F.timestamp_micros(F.lit(None if seen is None else seen - LATENESS_SECONDS * 10**6).cast("long"))
        table = merged.withColumn("closed", F.col("window_end") <= watermark)
        if not self.emitted.complete(EMITTED, batch_id):
            newly = table.where("closed")
            if current is not None:
                newly = newly.join(current.where("closed").select(*_KEY), _KEY, "left_anti")
            self.emitted.write(EMITTED, batch_id, newly.select("window_start", "window_end", "endpoint", "requests"))
        self.store.replace(WINDOWS, table)

    def closed_windows(self) -> DataFrame:
        """Every window emitted as final so far, once each."""
        return self.emitted.read_all(EMITTED, schema=CLOSED_WINDOW)


CLOSED_WINDOW = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("requests", T.LongType()),
    ]
)


def start_request_counts(spark: SparkSession, source: str, store: TableStore, checkpoint_location: str,
                         max_files_per_trigger: int | None = None, merge: WindowMerge | None = None):
    """Start the request-count stream over the request log files at ``source``."""
    checkpoint_root(spark)
    merge = merge or WindowMerge(store)
    reader = spark.readStream.schema(schemas.API_REQUEST)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (
        hourly_counts(reader.parquet(source))
        .writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )


def stream_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the request log of ``folder``; returns the final hourly counts per endpoint."""
    from agroclim.session import scratch_folder
    from agroclim.sources.tables import table_glob

    store = TableStore(spark, scratch_folder(spark, "request-counts"))
    query = start_request_counts(spark, table_glob(folder, "api_requests"), store, scratch_folder(spark, "request-counts-checkpoint"))
    run_to_end(query)
    return store.read(WINDOWS).select("window_start", "window_end", "endpoint", "requests")


STREAM_REQUEST_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, requested_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, requested_at) + INTERVAL 1 HOUR AS window_end,
       endpoint, count(*) AS requests
FROM api_requests GROUP BY ALL
"""
