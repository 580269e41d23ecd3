"""Long-term statistics on series made up for the tests."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from agroclim import schemas
from agroclim.operators import climate


def daily(spark, stations, first="1990-01-01", last="2019-12-31"):
    """One row per station and day; ``day`` counts from 0."""
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    return spark.createDataFrame([(s,) for s in stations], "station_code string").select("station_code", F.posexplode(days).alias("day", "date"))


def observations(rows, value):
    """``value`` as the daily maximum and as precipitation."""
    columns = {"id": F.col("day").cast("long"), "min_temp": F.lit(None).cast("int"), "max_temp": value, "precipitation": value}
    return rows.withColumns(columns).select(*schemas.STORED_OBSERVATION_COLUMNS)


def test_known_extremes_are_recovered(spark):
    """Yearly maxima drawn from a Gumbel distribution; a short, a patchy and a constant record have no row."""
    years, draw = range(1700, 2000), np.random.default_rng(5)
    drawn = {y: int(x) for y, x in zip(years, draw.gumbel(300, 20, len(years)))}
    rows = daily(spark, ["long"], "1700-01-01", "1999-12-31").unionByName(daily(spark, ["short"], last="1998-12-31"))
    rows = rows.unionByName(daily(spark, ["patchy", "constant"]).where("station_code = 'constant' OR month(date) < 7"))
    table = F.create_map(*[F.lit(x) for pair in drawn.items() for x in pair])
    value = F.when(F.col("station_code") == "long", F.when(F.dayofyear("date") == 200, table[F.year("date")]).otherwise(100)).otherwise(
        F.when(F.col("station_code") == "constant", 200).otherwise(200 + F.year("date") % 7)
    )
    found = {(r["station_code"], r["measure"]): r for r in climate.extreme_return_levels(observations(rows, value.cast("int"))).collect()}
    assert set(found) == {("long", "max_temp"), ("long", "precipitation")}
    row, maxima = found["long", "max_temp"], np.array(list(drawn.values())) / 10
    assert row["years"] == 300 and row["highest"] == max(maxima)
    assert row["location"] == pytest.approx(30, abs=0.3) and row["scale"] == pytest.approx(2, abs=0.3)

    def likelihood(location, scale):
        z = (maxima - location) / scale
        return -(np.log(scale) + z + np.exp(-z)).sum()

    best = likelihood(row["location"], row["scale"])
    assert all(likelihood(row["location"] + a, row["scale"] + b) < best for a, b in ((1e-3, 0), (-1e-3, 0), (0, 1e-3), (0, -1e-3)))
    assert math.exp(-math.exp(-(row["level_50"] - row["location"]) / row["scale"])) == pytest.approx(1 - 1 / 50)


def test_planted_shifts_are_found(spark):
    """Two shifts in one record, none in the other; both have seasons and noise."""
    season = 100 * F.cos(F.dayofyear("date") * 2 * math.pi / 365)
    noise = F.pmod(F.xxhash64("station_code", "date"), F.lit(41)) - 20
    shift = F.when(F.col("station_code") == "steady", 0).when(F.col("date") >= "2008-04-01", -5).when(F.col("date") >= "2000-10-01", 15).otherwise(0)
    obs = observations(daily(spark, ["moved", "steady"]), (season + noise + shift).cast("int"))
    rows = climate.station_record_breaks(obs).orderBy("station_code", "period").collect()
    assert [(r["station_code"], r["period"], r["first_month"], r["months"]) for r in rows] == [
        ("moved", 1, dt.date(1990, 1, 1), 129), ("moved", 2, dt.date(2000, 10, 1), 90), ("moved", 3, dt.date(2008, 4, 1), 141),
        ("steady", 1, dt.date(1990, 1, 1), 360),
    ]
    assert rows[0]["shift"] is None and rows[1]["shift"] == pytest.approx(1.5, abs=0.3) and rows[2]["shift"] == pytest.approx(-2, abs=0.3)


def test_best_split_is_the_best(spark):
    """Against every split tried in turn, and against the rule for short and constant series."""
    draw = np.random.default_rng(1)
    for n in (5, 23, 24, 60, 200):
        series = draw.normal(size=n) + (np.arange(n) > n // 3) * draw.choice([0, 3])
        whole = ((series - series.mean()) ** 2).sum()
        rest = {k: sum(((s - s.mean()) ** 2).sum() for s in (series[:k], series[k:])) for k in range(12, n - 11)}
        best = min(rest, key=rest.get, default=None)
        assert climate.best_split(series) == (best if rest and n * (1 - rest[best] / whole) > 15 else None)
    assert climate.best_split(np.full(50, 2.5)) is None
