"""Approximate and fitted results against brute force, and dense ids."""

import math

import numpy as np
import pytest

from agroclim.plans import ingest, weather, yields
from agroclim.sources.tables import read_table


@pytest.mark.parametrize("which", ["small", "odd"])
def test_quantiles_within_rank_error(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    got = {r.station_code: r for r in weather.approx_station_quantiles(spark, folder).collect()}
    values = {}
    for r in read_table(spark, folder, "station_obs").where("max_temp IS NOT NULL").select("station_code", "max_temp").collect():
        values.setdefault(r.station_code, []).append(r.max_temp)
    assert set(got) == set(values)
    for station, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[station].n == n
        for q, v in ((0.5, got[station].p50_max_temp), (0.9, got[station].p90_max_temp)):
            target = math.ceil(q * n)
            first = vals.index(v) + 1
            last = n - vals[::-1].index(v)
            assert first - 0.01 * n <= target <= last + 0.01 * n, (station, q, v)


def test_distinct_stations_within_five_percent(spark, odd_dir):
    got = {r.year: r for r in weather.approx_distinct_stations_per_year(spark, odd_dir).collect()}
    exact = {}
    for r in read_table(spark, odd_dir, "station_obs").where("date IS NOT NULL").select("station_code", "date").collect():
        exact.setdefault(r.date.year, [0, set()])
        exact[r.date.year][0] += 1
        if r.station_code is not None:
            exact[r.date.year][1].add(r.station_code)
    assert set(got) == set(exact)
    for year, (readings, stations) in exact.items():
        assert got[year].readings == readings
        assert abs(got[year].stations - len(stations)) <= 0.05 * len(stations)


def test_regression_matches_least_squares(spark, odd_dir):
    training = [r for r in yields.weather_vs_yield_by_year(spark, odd_dir).collect()
                if r.crop is not None and r.k_metric_tons is not None and r.avg_max_temp is not None and r.total_precipitation is not None]
    fits = {r.crop: r for r in yields.yield_weather_regression(spark, odd_dir).collect()}
    by_crop = {}
    for r in training:
        by_crop.setdefault(r.crop, []).append(r)
    assert set(fits) == set(by_crop)
    for crop, rows in by_crop.items():
        x = np.array([[1.0, r.avg_max_temp, r.total_precipitation] for r in rows])
        y = np.array([float(r.k_metric_tons) for r in rows])
        fit = fits[crop]
        assert fit.n == len(rows)
        if len(rows) < 3 or np.linalg.matrix_rank(x) < 3:
            assert fit.coef_max_temp is None
            continue
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        assert fit.intercept == pytest.approx(beta[0], rel=1e-6, abs=1e-6)
        assert fit.coef_max_temp == pytest.approx(beta[1], rel=1e-6, abs=1e-6)
        assert fit.coef_precipitation == pytest.approx(beta[2], rel=1e-6, abs=1e-6)
        sst = ((y - y.mean()) ** 2).sum()
        sse = ((y - x @ beta) ** 2).sum()
        assert fit.r2 == pytest.approx(1 - sse / sst, rel=1e-6, abs=1e-9)


def test_regression_refuses_collinear_or_short_series(spark):
    rows = [("corn", 1, 10.0, 5.0, 1), ("corn", 2, 20.0, 10.0, 2), ("corn", 3, 30.0, 15.0, 3), ("rye", 1, 1.0, 2.0, 1)]
    df = spark.createDataFrame(rows, "crop string, k_metric_tons int, avg_max_temp double, total_precipitation double, year int")
    from agroclim.operators.yields import yield_weather_regression

    got = {r.crop: r for r in yield_weather_regression(df).collect()}
    assert got["corn"].n == 3 and got["corn"].coef_max_temp is None and got["corn"].r2 is None
    assert got["rye"].n == 1 and got["rye"].intercept is None


@pytest.mark.parametrize("which", ["small", "odd"])
def test_ids_are_dense_after_the_largest_stored(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    numbered = ingest.assign_observation_ids(spark, folder)
    m = read_table(spark, folder, "station_obs").agg({"id": "max"}).first()[0]
    ids = sorted(r.id for r in numbered.select("id").collect())
    assert ids == list(range(m + 1, m + 1 + len(ids)))
    assert numbered.drop("id").distinct().count() == ingest.new_observations(spark, folder).count() == len(ids)
