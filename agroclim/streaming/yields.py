"""Continuous yield ingest: each arriving row not held yet is appended once.

Same exactly-once scheme as the station stream: a batch's new rows are
written whole to ``batch_id=<n>`` (computed only while that folder is
incomplete), then published to the yield table skipping ids already there.
The result equals a one-off load of all deliveries, however they are batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agroclim import schemas
from agroclim.operators import clean, diff
from agroclim.operators.ids import stored_largest_id, with_dense_ids
from agroclim.plans.ingest import NEW_YIELDS_SQL
from agroclim.session import checkpoint_root
from agroclim.sources.store import TableStore
from agroclim.streaming.common import BatchFolders, line_stream, not_published, run_to_end

YIELDS = "crop_yields"
ADDED = "yield_stream_added"


class YieldIngest:
    """The per-batch work of the yield stream."""

    def __init__(self, store: TableStore, output_root: str):
        self.store = store
        self.spark = store.spark
        self.out = BatchFolders(self.spark, output_root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        checkpoint_root(self.spark)
        if not self.out.complete(ADDED, batch_id):
            held = self.store.read(YIELDS)
            rows = clean.parse_yield_lines(batch)
            new = diff.rows_not_stored(rows, held, schemas.YIELD_COLUMNS)
            after = stored_largest_id(self.store, YIELDS)
            numbered = with_dense_ids(new, after).select(*schemas.STORED_YIELD_COLUMNS)
            self.store.note_id_mark(YIELDS, after + numbered.count())  # no other load can take these ids
            self.out.write(ADDED, batch_id, numbered)
        added = self.out.read(ADDED, batch_id)
        fresh = not_published(added, self.store.read(YIELDS))
        if not fresh.isEmpty():
            self.store.append(YIELDS, fresh)

    def added_rows(self) -> DataFrame:
        """Every row the stream has added so far, with its id."""
        return self.out.read_all(ADDED, schema=schemas.STORED_YIELD)


def start_yield_stream(spark: SparkSession, source: str, ingest: YieldIngest, checkpoint_location: str, *,
                       source_format: str = "parquet", max_files_per_trigger: int | None = None):
    """Start the yield stream over ``source`` with an ``availableNow`` trigger; returns the StreamingQuery."""
    return (
        line_stream(spark, source, source_format, max_files_per_trigger)
        .writeStream.foreachBatch(ingest)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )


def stream_yield_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the yield lines of ``folder`` into its yield table; returns the rows added."""
    from agroclim.plans.loads import open_store
    from agroclim.session import scratch_folder
    from agroclim.sources.tables import table_glob

    store = open_store(spark, folder, tables=(YIELDS,))
    ingest = YieldIngest(store, scratch_folder(spark, "yield-stream"))
    query = start_yield_stream(spark, table_glob(folder, "yield_lines"), ingest, scratch_folder(spark, "yield-stream-checkpoint"))
    run_to_end(query)
    return ingest.added_rows().select(*schemas.YIELD_COLUMNS)


STREAM_YIELD_FILES_SQL = NEW_YIELDS_SQL
