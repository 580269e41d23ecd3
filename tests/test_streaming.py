"""Streams give the same result however arrivals are batched, and survive a restart."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from agroclim.plans.loads import open_store
from agroclim.streaming import stations as station_stream
from agroclim.sources.store import TableStore


def stage_by(table_path: str, out_dir: str, column: str, chunk: int = 1) -> int:
    """Write a table as one Parquet file per value (or chunk of values) of ``column``, oldest first."""
    table = pq.read_table(table_path)
    df = table.to_pandas()
    values = sorted(df[column].unique())
    groups = [values[i : i + chunk] for i in range(0, len(values), chunk)]
    os.makedirs(out_dir, exist_ok=True)
    for n, group in enumerate(groups):
        part = df[df[column].isin(group)]
        path = os.path.join(out_dir, f"part-{n:05d}.parquet")
        pq.write_table(__import__("pyarrow").Table.from_pandas(part, schema=table.schema, preserve_index=False), path)
        os.utime(path, (1_600_000_000 + n, 1_600_000_000 + n))
    return len(groups)


def test_retried_batch_changes_nothing(spark, small_dir, tmp_path):
    store = open_store(spark, small_dir, str(tmp_path / "store"))
    ingest = station_stream.StationIngest(store, str(tmp_path / "out"))
    ingest.prepare()
    lines = spark.read.parquet(os.path.join(small_dir, "station_lines.parquet"))
    ingest(lines, 0)
    before = sorted(tuple(r) for r in store.read("station_obs").collect())
    ingest(lines, 0)
    assert sorted(tuple(r) for r in store.read("station_obs").collect()) == before


def test_half_written_attempt_is_ignored(spark, small_dir, tmp_path):
    store = open_store(spark, small_dir, str(tmp_path / "store"))
    ingest = station_stream.StationIngest(store, str(tmp_path / "out"), maintain_summary=False)
    ingest.prepare()
    # An attempt that died before its commit: files but no completion marker.
    broken = tmp_path / "out" / station_stream.ADDED / "batch_id=0" / "attempt-dead"
    broken.mkdir(parents=True)
    spark.createDataFrame([(999, "X", None, 1, 1, 1)], "id long, station_code string, date date, max_temp int, min_temp int, precipitation int") \
        .write.parquet(str(broken / "data"))
    assert not ingest.out.complete(station_stream.ADDED, 0)
    lines = spark.read.parquet(os.path.join(small_dir, "station_lines.parquet"))
    ingest(lines, 0)
    assert ingest.out.complete(station_stream.ADDED, 0)
    assert ingest.added_rows().where("id = 999").count() == 0


def test_ids_of_an_unpublished_batch_are_not_taken(spark, tmp_path, monkeypatch):
    """A batch stops before publishing, another load runs, and the batch is retried."""
    from agroclim import schemas
    from agroclim.plans import loads

    lines = spark.createDataFrame(
        [("wx_data/A1.txt", 1, "20000101\t1\t2\t3", None), ("wx_data/A1.txt", 2, "20000102\t1\t2\t3", None)], schemas.LINE
    ).selectExpr("file_path", "line_no", "line", "timestamp'2021-01-01' AS arrived_at")
    other = lines.selectExpr("'wx_data/B2.txt' AS file_path", "line_no", "line", "arrived_at")
    store = TableStore(spark, str(tmp_path / "store"))
    store.replace("station_obs", spark.createDataFrame([], schemas.STORED_OBSERVATION))
    ingest = station_stream.StationIngest(store, str(tmp_path / "out"), maintain_summary=False)

    def stop(*_):
        raise RuntimeError("stopped before publishing")

    with monkeypatch.context() as patch:
        patch.setattr(station_stream, "append_rows", stop)
        with pytest.raises(RuntimeError):
            ingest(lines, 0)
    assert loads.load_observations(store, other).loaded == 2
    ingest(lines, 0)
    rows = store.read("station_obs").collect()
    assert sorted(r["station_code"] for r in rows) == ["A1", "A1", "B2", "B2"]
    assert len({r["id"] for r in rows}) == 4


def test_live_summary_includes_other_writes(spark, tmp_path):
    """Between two batches another job loads rows and one replaces the table; the summary follows both."""
    from agroclim import schemas
    from agroclim.plans import loads

    def lines(station: str, *days: str):
        rows = [(f"wx_data/{station}.txt", n, day) for n, day in enumerate(days, 1)]
        return spark.createDataFrame(rows, "file_path string, line_no int, line string").selectExpr(
            "*", "timestamp'2021-01-01' AS arrived_at"
        )

    def summary():
        return {r["year"]: (r["avg_max_temp"], r["total_precipitation"]) for r in ingest.summary().collect()}

    store = TableStore(spark, str(tmp_path / "store"))
    store.replace("station_obs", spark.createDataFrame([], schemas.STORED_OBSERVATION))
    ingest = station_stream.StationIngest(store, str(tmp_path / "out"))
    ingest.prepare()
    ingest(lines("A1", "20000101\t100\t20\t300"), 0)
    assert summary() == {2000: (10.0, 3.0)}
    assert loads.load_observations(store, lines("B2", "20000101\t300\t20\t100", "20010101\t50\t20\t-9999")).loaded == 2
    ingest(lines("C3", "20000101\t200\t20\t200"), 1)
    assert summary() == {2000: (20.0, 6.0), 2001: (5.0, None)}
    loads.delete_rows(store, "station_obs", F.col("station_code") == "B2")
    ingest(lines("D4", "20000101\t600\t20\t0"), 2)
    assert summary() == {2000: (30.0, 5.0)}


def test_first_sums_spare_batches_the_search_for_the_largest_id(spark, small_dir, tmp_path):
    store = open_store(spark, small_dir, str(tmp_path / "store"))
    largest = store.read("station_obs").agg(F.max("id")).first()[0]
    station_stream.StationIngest(store, str(tmp_path / "out")).prepare()
    assert store.id_mark("station_obs") == largest
