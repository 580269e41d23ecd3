"""Changes that rewrite only the years they touch, and the yearly summary that follows them; readings are made up."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from agroclim import schemas
from agroclim.operators.summaries import station_year_summary
from agroclim.plans import loads, running_summary
from agroclim.sources.store import TableStore

COLUMNS = schemas.STORED_OBSERVATION_COLUMNS


@pytest.fixture()
def store(spark, tmp_path):
    """Ten readings in each of 2001 to 2004, and two without a date; partitioned by year."""
    rows = [(10 * y + d, f"S{d % 3}", dt.date(2000 + y, 1, 1 + d), 10 * d, None if d == 4 else d, y) for y in range(1, 5) for d in range(10)]
    rows += [(90, "S1", None, 5, None, None), (91, None, None, None, None, None)]
    made = TableStore(spark, str(tmp_path / "store"))
    made.replace("station_obs", spark.createDataFrame(rows, schemas.STORED_OBSERVATION))
    loads.partition_by_year(made)
    return made


def years_written(store):
    return sorted(os.path.basename(p) for p in glob.glob(f"{store.current_path('station_obs')}/year=*"))


def rows_of(store):
    return sorted(map(tuple, store.read("station_obs").select(*COLUMNS).collect()), key=str)


def fresh_summary(store):
    rows = store.read("station_obs").withColumn("station_code", F.lit("all"))
    return sorted(map(tuple, station_year_summary(rows).drop("station_code").collect()), key=str)


def held_summary(store):
    running_summary.update_summary(store)
    return sorted(map(tuple, running_summary.held_summary(store).collect()), key=str)


def test_only_touched_years_are_rewritten(store):
    before = rows_of(store)
    loads.update_rows(store, "station_obs", F.col("id") == 23, {"max_temp": F.lit(999)})
    assert years_written(store) == ["year=2002"]
    expected = [(*r[:3], 999, *r[4:]) if r[0] == 23 else r for r in before]
    assert rows_of(store) == sorted(expected, key=str)
    loads.delete_rows(store, "station_obs", F.year("date") == 2003)
    assert years_written(store) == [] and {r[2].year for r in rows_of(store) if r[2]} == {2001, 2002, 2004}
    loads.delete_rows(store, "station_obs", F.col("date").isNull() & F.col("station_code").isNull())
    assert years_written(store) == ["year=__HIVE_DEFAULT_PARTITION__"] and len(rows_of(store)) == 31
    versions = store.versions("station_obs")
    loads.delete_rows(store, "station_obs", F.col("id") == 12345)
    assert store.versions("station_obs") == versions  # nothing to do, nothing written


def test_a_row_moves_to_another_year(store):
    loads.update_rows(store, "station_obs", F.col("id") == 10, {"date": F.lit(dt.date(2009, 5, 5))})
    assert years_written(store) == ["year=2001", "year=2009"]
    assert store.read("station_obs").where("year = 2009").select("id").collect() == [(10,)]


def test_a_stopped_run_leaves_the_old_state(store):
    """Half a snapshot, without the marker that Spark writes last, is not read, and the next run goes past it."""
    before = rows_of(store)
    loads.update_rows(store, "station_obs", F.col("id") == 23, {"max_temp": F.lit(999)})
    os.remove(f"{store.current_path('station_obs')}/_SUCCESS")
    assert rows_of(store) == before
    loads.update_rows(store, "station_obs", F.col("id") == 24, {"max_temp": F.lit(7)})
    assert [r[3] for r in rows_of(store) if r[0] in (23, 24)] == [30, 7]


def test_summary_follows_all_kinds_of_changes(store, spark):
    """Updates, deletes, appends and several changes at once, each time against a fresh summary."""
    assert held_summary(store) == fresh_summary(store)
    loads.update_rows(store, "station_obs", F.col("id").isin(11, 23, 90), {"max_temp": F.lit(None), "precipitation": F.lit(77)})
    assert held_summary(store) == fresh_summary(store)
    assert held_summary(store) == fresh_summary(store)  # a rerun counts nothing twice
    changed = {r["year"]: r["changed_in"] for r in store.read(running_summary.SUMS).collect()}
    assert changed[2001] == changed[2002] == changed[None] > changed[2003] == changed[2004]
    more = spark.createDataFrame([(200 + i, "S9", dt.date(2004 + i, 2, 2), 5, 5, 5) for i in range(3)], schemas.STORED_OBSERVATION)
    store.append("station_obs", more.withColumn("year", F.year("date")))
    loads.delete_rows(store, "station_obs", F.year("date") == 2003)
    loads.update_rows(store, "station_obs", F.col("id") == 201, {"min_temp": F.lit(-5)})
    store.append("station_obs", more.withColumn("id", F.col("id") + 100).withColumn("year", F.year("date")))
    assert held_summary(store) == fresh_summary(store)
    assert 2003 not in {row[0] for row in held_summary(store)}
    loads.partition_by_year(store)  # a new layout comes without changes
    assert held_summary(store) == fresh_summary(store)

