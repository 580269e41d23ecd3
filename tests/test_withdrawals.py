"""Withdrawn deliveries and consolidated station files; stations, files and readings are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from agroclim import schemas
from agroclim.operators import clean
from agroclim.plans import loads
from agroclim.plans.withdrawals import withdraw_files
from agroclim.sources.store import TableStore

DAY = dt.date(2001, 12, 20)
LINES = "file_path string, line_no int, line string, arrived_at timestamp"


@pytest.fixture(scope="module")
def lines(spark):
    """Six files of three stations, delivered over each other, with repeats, gaps and unreadable dates."""
    rng, rows = random.Random(5), []
    for n, name in enumerate(["A.txt", "A.v2.txt", "B (1).txt", "B (1).v2.txt", "C.v2.txt", "A.v3.txt"]):
        for line_no in range(1, 21):
            day = (DAY + dt.timedelta(rng.randrange(25))).strftime("%Y%m%d") if line_no % 7 else "unknown"
            fields = [day, *(str(rng.choice([-9999, 1, 2, 3])) for _ in range(3))]
            rows.append((f"wx/{name}", line_no, "\t".join(fields), dt.datetime(2002, 3, 1 + n % 4)))
    return spark.createDataFrame(rows, LINES)


@pytest.fixture(scope="module")
def earlier(spark):
    """Stored readings of the same stations, two for some days, and some without a date or a station."""
    rng = random.Random(6)
    rows = [(i, rng.choice(["A", "B (1)", "C", None]), DAY + dt.timedelta(rng.randrange(25)), rng.choice([None, 1, 2]), 2, 3) for i in range(1, 60)]
    return spark.createDataFrame(rows + [(70, "A", None, 1, 1, 1), (71, None, None, None, None, None)], schemas.STORED_OBSERVATION)


def store_of(spark, root, obs, by_year):
    store = TableStore(spark, root)
    store.replace(loads.OBSERVATIONS, obs)
    if by_year:
        loads.partition_by_year(store)
    return store


def rows_of(store, *columns):
    return sorted(map(tuple, store.read(loads.OBSERVATIONS).select(*(columns or schemas.OBSERVATION_COLUMNS)).collect()), key=str)


@pytest.mark.parametrize("by_year", [False, True])
def test_withdrawing_equals_never_having_applied(spark, tmp_path, lines, earlier, by_year):
    faulty = F.col("file_path").contains(".v2.")
    store, expected = (store_of(spark, str(tmp_path / name), earlier, by_year) for name in ("applied", "without"))
    before = store.read(loads.OBSERVATIONS)
    loads.upsert_observations(expected, lines.where(~faulty))
    loads.upsert_observations(store, lines)
    applied = {r[0]: r[1:] for r in rows_of(store, "id", "station_code", "date")}
    readings = {r[:2]: r[2:] for r in rows_of(store, "station_code", "date", *schemas.MEASURES) if r[0] and r[1]}
    report = withdraw_files(store, lines, faulty, before).collect()
    assert rows_of(store) == rows_of(expected)
    kept = {r[0]: r[1:] for r in rows_of(store, "id", "station_code", "date")}
    assert all(applied.get(i, day) == day for i, day in kept.items()) and len(kept) == len(rows_of(store))
    assert {r.action for r in report} == {"removed", "restored"}
    for r in report:
        assert readings[r.station_code, r.date] == (r.old_max_temp, r.old_min_temp, r.old_precipitation)
        now = [x[2:] for x in rows_of(store, "station_code", "date", *schemas.MEASURES) if x[:2] == (r.station_code, r.date)]
        assert ((r.new_max_temp, r.new_min_temp, r.new_precipitation) in now) == (r.action == "restored")
    versions = store.versions(loads.OBSERVATIONS)
    assert withdraw_files(store, lines, faulty, before).count() == 0 and store.versions(loads.OBSERVATIONS) == versions


def test_stations_without_a_withdrawn_file_are_not_parsed(spark, tmp_path, lines, earlier, monkeypatch):
    parsed, parse = [], clean.parse_station_lines

    def parse_station_lines(lines, keep=()):
        parsed.append({r.file_path for r in lines.select("file_path").distinct().collect()})
        return parse(lines, keep)

    store = store_of(spark, str(tmp_path), earlier, False)
    before = store.read(loads.OBSERVATIONS)
    loads.upsert_observations(store, lines)
    monkeypatch.setattr(clean, "parse_station_lines", parse_station_lines)
    assert withdraw_files(store, lines, F.col("file_path").contains("C.v2."), before).count()
    assert parsed == [{"wx/C.v2.txt"}]
