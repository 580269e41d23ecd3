"""Pages, totals and JSON documents of the endpoints, and the request-log answers."""

import datetime as dt
import json

import pytest

from agroclim import schemas
from agroclim.operators import answers, corrections
from agroclim.sources.tables import read_table

D = dt.date


def sample_obs(spark):
    rows = [
        (1, "A1", D(2000, 1, 1), 100, -50, 20),
        (2, "A1", D(2000, 1, 2), 200, None, 30),
        (3, "A1", D(2001, 1, 1), None, None, None),
        (4, "B2", D(2000, 1, 1), 300, -150, 50),
        (5, "B2", D(2002, 1, 1), 12, None, None),
        (6, "B2", None, 10, 20, 300),
    ]
    return spark.createDataFrame(rows, schemas.STORED_OBSERVATION)


def test_outdated_answers_keep_odd_rows_apart(spark):
    """Two files at one time, a delivery without a time, undated lines and a request without a time."""
    t = [dt.datetime(2021, 1, day) for day in range(1, 5)]
    delivered = [
        ("A1", D(2000, 1, 1), t[1], "a/A1.txt", 9, 110, 0, 0),
        ("A1", D(2000, 1, 1), t[1], "b/A1.txt", 1, 120, 0, 0),  # the greater path wins
        ("A1", D(2000, 1, 1), t[3], "b/A1.txt", 1, 120, 0, 0),  # nothing new
        ("A1", D(2000, 1, 2), None, "a/A1.txt", 2, 205, None, None),
        ("A1", None, t[1], "a/A1.txt", 3, 1, 1, 1),
        (None, D(2000, 1, 1), t[2], "a/.txt", 1, None, None, None),
    ]
    parsed = spark.createDataFrame(
        delivered,
        "station_code string, date date, arrived_at timestamp, file_path string, line_no int, max_temp int, min_temp int, precipitation int",
    )
    versions = corrections.reading_versions(parsed, sample_obs(spark))
    held = {(v.station_code, v.date, v.version): (v.valid_from, v.valid_to, v.max_temp) for v in versions.collect()}
    assert held["A1", D(2000, 1, 1), 1] == (None, t[1], 100)
    assert held["A1", D(2000, 1, 1), 2] == (t[1], None, 120)
    assert {held["A1", D(2000, 1, 2), v][2] for v in (1, 2)} == {200, 205}
    assert held[None, D(2000, 1, 1), 1] == (t[2], None, None)
    assert len(held) == 8

    asked = [(1, t[0], "A1", "2000-01-01"), (2, t[2], "A1", "2000-01-01"), (3, t[0], None, "2000"), (4, t[0], "C3", None), (5, None, "A1", None)]
    requests = spark.createDataFrame(
        [(i, at, "/api/weather/", station, date) for i, at, station, date in asked],
        "request_id long, requested_at timestamp, endpoint string, station string, date string",
    )
    found = {a.request_id: (a.matches, a.outdated, a.added_since) for a in answers.outdated_answers(requests, versions).collect()}
    assert found == {1: (1, 1, 0), 2: (1, 0, 0), 3: (3, 2, 1), 4: (0, 0, 0)}
