"""The generic delivery pipeline: collect lines, clean them, load the new rows idempotently.

A :class:`Dataset` says how a delivery's lines become typed rows and where
they are stored; :func:`load_dataset` runs the load for any dataset.  The
station and yield loads are two instances; a team adds a dataset by
declaring one more.

A load:

1. cleans and de-duplicates the batch (NULL equal to NULL), checkpointing it;
2. takes only the stored rows sharing a key with the batch -- or equal to a
   batch row, for a dataset without a key (the batch's keys are broadcast
   when measured small, so the stored table is filtered where it is
   scanned, not shuffled); a table partitioned by year is first cut down to
   the years the batch touches;
3. flags every distinct row as stored or new with one aggregation, and
   groups the new rows with the stored ones per key to find conflicts --
   keys that would hold two different rows (keys with a NULL part never
   conflict, as in SQL unique constraints);
4. refuses the whole batch when there is a conflict, writing the keys for
   review; otherwise numbers the new rows after the largest stored id and
   appends them in one write, then marks the ids handed out so the next
   load finds the largest id without scanning the whole id column.

A rerun -- or a restart after a stop -- adds no row twice, because rows already
stored are never new.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agroclim import schemas
from agroclim.functions.calendar import year_of
from agroclim.operators import clean, diff
from agroclim.operators.ids import stored_largest_id, with_dense_ids
from agroclim.session import checkpoint_root
from agroclim.sources.store import TableStore


@dataclass(frozen=True)
class Dataset:
    """A delivered dataset and its stored table."""

    name: str
    table: str
    columns: tuple[str, ...]
    stored_columns: tuple[str, ...]
    clean: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...] = ()
    conflicts_table: str | None = None
    judge: Callable[[DataFrame], DataFrame] | None = None
    bad_lines_table: str | None = None
    partition_columns: tuple[tuple[str, Callable[[], Column]], ...] = ()


@dataclass
class LoadReport:
    offered: int
    new_rows: int
    conflicts: int
    loaded: int
    status: str


STATIONS = Dataset(
    name="observations",
    table="station_obs",
    columns=tuple(schemas.OBSERVATION_COLUMNS),
    stored_columns=tuple(schemas.STORED_OBSERVATION_COLUMNS),
    clean=clean.parse_station_lines,
    key=tuple(diff.OBSERVATION_KEY),
    conflicts_table="station_load_conflicts",
    judge=clean.judge_station_lines,
    bad_lines_table="station_line_quarantine",
    partition_columns=(("year", lambda: year_of("date")),),
)

YIELDS = Dataset(
    name="yields",
    table="crop_yields",
    columns=tuple(schemas.YIELD_COLUMNS),
    stored_columns=tuple(schemas.STORED_YIELD_COLUMNS),
    clean=clean.parse_yield_lines,
)


def with_partition_columns(dataset: Dataset, stored: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with the derived partition columns (say the year) that the stored table carries."""
    return rows.withColumns({name: make() for name, make in dataset.partition_columns if name in stored.columns})


def append_rows(store: TableStore, dataset: Dataset, stored: DataFrame, rows: DataFrame) -> None:
    """Append stored-layout rows; in a table partitioned by year they land in their years."""
    store.append(dataset.table, with_partition_columns(dataset, stored, rows))


def in_partitions(name: str, values: list) -> Column:
    """Filter for the partitions ``values`` (None for the NULL one) of column ``name``."""
    return F.col(name).isin([v for v in values if v is not None]) | (F.col(name).isNull() if None in values else F.lit(False))


def prune_to_batch_partitions(stored: DataFrame, dataset: Dataset, batch: DataFrame) -> DataFrame:
    """Keep only the stored partitions that the batch's rows fall into.

    For a table partitioned by a column derived from the rows (year of the
    day), the batch's distinct partition values -- bounded by the partition
    domain, not by the data -- are collected and turned into a partition
    filter, so the scan skips every other partition.
    """
    for name, make in dataset.partition_columns:
        if name not in stored.columns:
            continue
        values = [row[0] for row in batch.select(make().alias(name)).distinct().collect()]
        stored = stored.where(in_partitions(name, values))
    return stored


def set_aside(store: TableStore, table: str, bad_lines: DataFrame) -> None:
    """Add lines to a review table, each once; lines of earlier deliveries stay in it."""
    if store.exists(table):
        bad_lines = diff.rows_not_stored(bad_lines, store.read(table), bad_lines.columns)
    store.append(table, bad_lines)


def load_dataset(store: TableStore, dataset: Dataset, lines: DataFrame) -> LoadReport:
    """Load one delivery of ``dataset`` into its stored table (see the module notes)."""
    spark = store.spark
    checkpoint_root(spark)
    columns = list(dataset.columns)
    stored = store.read(dataset.table)
    judged = None
    if dataset.judge is not None and dataset.bad_lines_table:
        # One parse serves both the quarantine and the load.
        judged = dataset.judge(lines).persist(StorageLevel.MEMORY_AND_DISK)
        set_aside(store, dataset.bad_lines_table, clean.bad_lines_of(judged))
        parsed = judged.select(*columns)
    else:
        parsed = dataset.clean(lines)
    batch = diff.distinct_rows(parsed, columns).checkpoint(eager=True)
    offered = batch.count()
    if judged is not None:
        judged.unpersist()

    conflicts = 0
    # Only stored rows sharing a key with the batch (all columns when there is no key) matter.
    touched = diff.stored_rows_touching(prune_to_batch_partitions(stored, dataset, batch), batch, list(dataset.key) or columns)
    compared = diff.compare_with_store(batch, touched, columns)
    compared = compared.persist(StorageLevel.MEMORY_AND_DISK)
    if dataset.key:
        conflict_keys = diff.key_versions(compared.na.drop(subset=list(dataset.key)), list(dataset.key)).where(
            (F.col("n_new") >= 1) & (F.col("n_versions") >= 2)
        ).select(*dataset.key, "n_versions", "in_store")
        if dataset.conflicts_table:
            store.replace(dataset.conflicts_table, conflict_keys)
            conflicts = store.read(dataset.conflicts_table).count()
        else:
            conflicts = conflict_keys.count()
    new = compared.where(F.col("in_batch") & ~F.col("in_store")).select(*columns)
    new_rows = new.count()

    loaded, status = 0, "refused"
    if conflicts == 0:
        status = "loaded"
        if new_rows:
            after = stored_largest_id(store, dataset.table)
            numbered = with_dense_ids(new, after).select(*dataset.stored_columns)
            append_rows(store, dataset, stored, numbered)
            store.note_id_mark(dataset.table, after + new_rows)
            loaded = new_rows
    compared.unpersist()
    return LoadReport(offered, new_rows, conflicts, loaded, status)
