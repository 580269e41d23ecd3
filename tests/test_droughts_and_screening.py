"""Droughts and sensor faults planted in made-up station records."""

import datetime as dt
import math
import random

import pytest

from agroclim import schemas
from agroclim.operators.droughts import drought_periods
from agroclim.operators.screening import temperature_faults, without_faults

FIRST = dt.date(1990, 1, 1)


def record(spark, station, days, reading):
    """A station's daily readings; ``reading`` gives the three measures of a day."""
    dates = [FIRST + dt.timedelta(n) for n in range(days)]
    return spark.createDataFrame([(n, station, d, *reading(n, d)) for n, d in enumerate(dates)], schemas.STORED_OBSERVATION)


def test_a_planted_drought_is_found(spark):
    def reading(n, day):
        return None, None, 0 if day.year == 1997 and 4 <= day.month <= 8 else 100

    obs = record(spark, None, 12 * 365, reading)
    (found,) = drought_periods(obs).collect()
    # Rain counts over three months, so the drought lasts two months longer than the dry spell.
    assert found[:4] == (None, dt.date(1997, 4, 1), dt.date(1997, 10, 1), 7)
    # One year of twelve that differs is always so many deviations below their mean.
    assert found.lowest_index == pytest.approx(-math.sqrt(11)) and found.severity == pytest.approx(7 * math.sqrt(11))
    assert drought_periods(obs.where("year(date) < 1999")).count() == 0  # nine years tell too little


def test_faults_are_found_and_blanked(spark):
    rng = random.Random(2)

    def reading(n, day):
        high = 900 if n == 40 else 150 if 100 <= n < 110 else 151 if 200 <= n < 209 else 100 + 2 * rng.randrange(20)
        return high, None if n % 2 else rng.randrange(30), 5

    obs = record(spark, None, 800, reading)
    faults = temperature_faults(obs).checkpoint()
    found = {(r.date - FIRST).days: (r.measure, r.value, r.problem) for r in faults.collect()}
    assert found == {40: ("max_temp", 900, "outlier")} | {n: ("max_temp", 150, "stuck") for n in range(100, 110)}
    before, after = ({r.id: r for r in df.collect()} for df in (obs, without_faults(obs, faults)))
    assert before.keys() == after.keys()
    for i, r in after.items():
        assert r.max_temp == (None if i in found else before[i].max_temp)
        assert (r.min_temp, r.precipitation, r.max_temp_problem) == (before[i].min_temp, 5, found[i][2] if i in found else None)
    assert temperature_faults(obs.limit(0)).count() == 0
