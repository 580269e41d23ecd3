"""Window analytics against plain-Python brute force on small made-up series with odd rows."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from agroclim import schemas
from agroclim.operators import screening, sizing, timeseries

D = dt.date


def made_up_obs(spark, seed=7):
    """A few stations over ~80 days, with missing days, NULL measures, NULL dates and repeated days."""
    rng = random.Random(seed)
    rows, next_id = [], 1
    for station in ("A1", "B2", "C3 "):
        for offset in range(80):
            if rng.random() < 0.2:
                continue
            day = D(2003, 6, 1) + dt.timedelta(days=offset)
            copies = 2 if rng.random() < 0.05 else 1
            for _ in range(copies):
                mx = None if rng.random() < 0.1 else rng.randint(250, 340)
                pr = None if rng.random() < 0.2 else rng.randint(0, 40)
                rows.append((next_id, station, day, mx, rng.randint(-20, 150), pr))
                next_id += 1
        rows.append((next_id, station, None, 330, 10, 5))
        next_id += 1
    return rows, spark.createDataFrame(rows, schemas.STORED_OBSERVATION)


def test_rolling_matches_brute_force(spark):
    rows, df = made_up_obs(spark)
    got = {(r.station_code, r.date): (r.precip_7d, r.days_reported) for r in timeseries.rolling_precipitation(df).collect()}
    days = {(s, d) for _, s, d, *_ in rows if d is not None}
    assert set(got) == days
    for station, day in days:
        window = [r for r in rows if r[1] == station and r[2] is not None and 0 <= (day - r[2]).days <= 6]
        values = [r[5] for r in window if r[5] is not None]
        reported = {r[2] for r in window if r[5] is not None}
        assert got[(station, day)] == ((sum(values) if values else None), len(reported))


def test_heat_waves_match_brute_force(spark):
    rows, df = made_up_obs(spark)
    got = sorted(tuple(r) for r in timeseries.heat_wave_runs(df, threshold=300, min_days=3).collect())
    expected = []
    for station in {r[1] for r in rows}:
        hot = {}
        for r in rows:
            if r[1] == station and r[2] is not None and r[3] is not None and r[3] >= 300:
                hot[r[2]] = max(hot.get(r[2], r[3]), r[3])
        run = []
        for day in sorted(hot) + [None]:
            if day is not None and run and (day - run[-1]).days == 1:
                run.append(day)
                continue
            if len(run) >= 3:
                expected.append((station, run[0], run[-1], len(run), max(hot[d] for d in run)))
            run = [day] if day is not None else []
    assert got == sorted(expected)


def test_gaps_match_brute_force(spark):
    rows, df = made_up_obs(spark)
    got = sorted(tuple(r) for r in timeseries.station_gaps(df).collect())
    expected = []
    for station in {r[1] for r in rows}:
        present = sorted({r[2] for r in rows if r[1] == station and r[2] is not None})
        for a, b in zip(present, present[1:]):
            if (b - a).days > 1:
                expected.append((station, a + dt.timedelta(days=1), b - dt.timedelta(days=1), (b - a).days - 1))
    assert got == sorted(expected)


def test_hottest_days_keep_ties(spark):
    rows = [(i, "A1", D(2000, 1, i), 300 if i <= 12 else 100, 0, 0) for i in range(1, 20)]
    df = spark.createDataFrame(rows, schemas.STORED_OBSERVATION)
    got = timeseries.hottest_days_per_year(df, top=10).collect()
    assert len(got) == 12 and {r.rank for r in got} == {1}


def test_filled_series_matches_brute_force(spark):
    rows, df = made_up_obs(spark, seed=11)
    got = {(r.station_code, r.date): r for r in timeseries.filled_daily_series(df, max_gap=2).collect()}
    for station in {r[1] for r in rows}:
        latest = {r[2]: r for r in sorted(r for r in rows if r[1] == station and r[2])}
        warm = {day: r[3] for day, r in latest.items() if r[3] is not None}
        day = min(latest)
        while day <= max(latest):
            before = max((d for d in warm if d <= day), default=None)
            after = min((d for d in warm if d >= day), default=None)
            expected = None
            if day in warm:
                expected = warm[day]
            elif before and after and (after - before).days <= 3:
                expected = warm[before] + (warm[after] - warm[before]) * (day - before).days / (after - before).days
            found = got.pop((station, day)).max_temp
            assert found == expected or abs(found - expected) < 1e-9
            day += dt.timedelta(days=1)
    assert not got


def test_trend_ignores_seasons(spark):
    # Warm summers, cold winters, and a degree more every decade.
    days = [D(1990, 1, 1) + dt.timedelta(days=i) for i in range(0, 7305, 5)]
    rows = [(i, "A1", day, (200 if 4 <= day.month <= 9 else 20) + i // 73, 0, 0) for i, day in enumerate(days)]
    rows.append((9999, "B2", D(2000, 1, 1), 10, 0, 0))
    got = {r.station_code: r for r in timeseries.temperature_trends(spark.createDataFrame(rows, schemas.STORED_OBSERVATION)).collect()}
    assert 0.9 < got["A1"].trend_per_decade < 1.1 and got["A1"].readings == len(days)
    assert got["B2"].trend_per_decade is None


def deals(df):
    """How many tasks the plan of ``df`` deals rows to, where it fixes the number."""
    return [int(n) for n in re.findall(r", (\d+)\), REPARTITION_BY_NUM", df._jdf.queryExecution().executedPlan().toString())]


def test_filled_series_is_made_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 10)
    rows, df = made_up_obs(spark)
    assert -(-len(rows) // 10) in deals(timeseries.filled_daily_series(df))


def test_duplicate_lines_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 10)
    rows, df = made_up_obs(spark)
    parsed = df.select("*", F.lit("wx_data/A1.txt").alias("file_path"))
    assert -(-len(rows) // 10) in deals(timeseries.duplicate_line_report(parsed))


def test_faults_are_sought_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 10)
    rows, df = made_up_obs(spark)
    assert -(-2 * len(rows) // 10) in deals(screening.temperature_faults(df))
