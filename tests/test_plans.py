"""Physical plans: what a job must and must not do at scale."""

import inspect
import re

import pytest

from agroclim import schemas
from agroclim.operators import arrivals, clean, diff
from agroclim.plans import weather
from agroclim.sources.tables import read_table

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [weather.wettest_stations_per_year])
def test_rankings_limit_each_group_before_the_shuffle(spark, small_dir, job):
    assert "WindowGroupLimit" in executed_plan(job(spark, small_dir))


def test_year_lookup_reaches_the_scan(spark, small_dir):
    plan = executed_plan(weather.observations_for_year(spark, small_dir))
    assert "GreaterThanOrEqual(date,1998-01-01)" in plan and "LessThanOrEqual(date,1998-12-31)" in plan


def test_summary_reads_only_the_columns_it_needs(spark, small_dir):
    plan = executed_plan(weather.yearly_weather_summary(spark, small_dir))
    assert "ReadSchema: struct<date:date,max_temp:int,min_temp:int,precipitation:int>" in plan
    # Partial aggregation before the shuffle, final after it.
    assert plan.count("HashAggregate") >= 2


def test_load_prunes_the_stored_side_with_a_broadcast(spark, small_dir):
    batch = diff.distinct_rows(clean.parse_station_lines(read_table(spark, small_dir, "station_lines")), schemas.OBSERVATION_COLUMNS)
    touched = diff.stored_rows_touching(read_table(spark, small_dir, "station_obs"), batch, diff.OBSERVATION_KEY)
    touched.count()
    plan = executed_plan(touched)
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_hottest_days_rank_temperatures_not_readings(spark, small_dir):
    """Only counts per year and temperature are shuffled; the readings meet the ranks where they are scanned."""
    plan = executed_plan(weather.hottest_days_per_year(spark, small_dir))
    shuffled = [part.lstrip("+- \n:") for part in plan.split("Exchange hashpartitioning")[1:]]
    assert shuffled and all("partial_count" in part or "partial_sum" in part or "HashAggregate" in part for part in shuffled)
    assert "BroadcastHashJoin" in plan


def test_arriving_readings_are_made_distinct_once(spark, small_dir):
    """Held rows are looked up by the lines' own keys, not by a second set of distinct readings."""
    lines = clean.parse_station_lines(read_table(spark, small_dir, "station_lines"), keep=("arrived_at", "file_path", "line_no"))
    plan = executed_plan(arrivals.apply_arrivals(read_table(spark, small_dir, "station_obs"), lines).added)
    distinct = re.findall(r"HashAggregate\(keys=\[[^\]]*arrived_at", plan)
    assert len(distinct) == 2  # before and after one shuffle
