"""Load, refresh and maintenance jobs on a small made-up store."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from agroclim import schemas
from agroclim.operators.ids import largest_id
from agroclim.plans import loads
from agroclim.sources.store import TableStore
from tests.test_parsing import lines_df

D = dt.date

SUMMARY_ROWS = [(1, 1999, 1.0, 2.0, 3.0), (2, 2050, 9.0, 9.0, 9.0)]


def new_store(spark, scratch, obs_rows=(), yield_rows=()):
    store = TableStore(spark, scratch)
    store.replace("station_obs", spark.createDataFrame(list(obs_rows), schemas.STORED_OBSERVATION))
    store.replace(
        "crop_yields",
        spark.createDataFrame(list(yield_rows), "id bigint, year int, crop string, k_metric_tons int, country string"),
    )
    store.replace(
        "year_summaries",
        spark.createDataFrame(SUMMARY_ROWS, "id bigint, year int, avg_max_temp double, avg_min_temp double, total_precipitation double"),
    )
    return store


FIRST = [
    ("wx_data/A1.txt", "20000101\t100\t-50\t20"),
    ("wx_data/A1.txt", "20000101\t100\t-50\t20"),
    ("wx_data/A1.txt", "20000102\t  200\t-9999\t30"),
    ("wx_data/A1.txt", "20010101\t-9999\t -9999\t-9999"),
    ("wx_data/B2.v2.txt", "20000101\t300\t-150\t50\textra"),
    ("wx_data/B2.v2.txt", "20020101\t12.7\tabc"),
    ("wx_data/B2.v2.txt", "20020230\t10\t20\t300"),
    ("wx_data/notes.csv", "anything"),
]


def observations(store):
    return sorted(
        (tuple(r) for r in store.read("station_obs").select(*schemas.STORED_OBSERVATION_COLUMNS).collect()),
        key=lambda r: r[0],
    )


def test_first_load_then_reload(spark, scratch):
    store = new_store(spark, scratch)
    first = loads.load_observations(store, lines_df(spark, FIRST))
    assert (first.offered, first.new_rows, first.conflicts, first.loaded, first.status) == (6, 6, 0, 6, "loaded")
    rows = observations(store)
    assert [r[0] for r in rows] == [1, 2, 3, 4, 5, 6]
    again = loads.load_observations(store, lines_df(spark, FIRST))
    assert (again.new_rows, again.loaded, again.status) == (0, 0, "loaded")
    assert observations(store) == rows


def test_correction_is_refused_and_table_unchanged(spark, scratch):
    store = new_store(spark, scratch)
    loads.load_observations(store, lines_df(spark, FIRST))
    before = observations(store)
    bad = loads.load_observations(store, lines_df(spark, [("wx_data/A1.txt", "20000101\t101\t-50\t20")]))
    assert (bad.new_rows, bad.conflicts, bad.loaded, bad.status) == (1, 1, 0, "refused")
    assert observations(store) == before
    conflicts = [tuple(r) for r in store.read(loads.CONFLICTS).collect()]
    assert conflicts == [("A1", D(2000, 1, 1), 2, True)]


def test_null_dates_never_conflict(spark, scratch):
    store = new_store(spark, scratch)
    loads.load_observations(store, lines_df(spark, FIRST))
    ok = loads.load_observations(store, lines_df(spark, [("wx_data/B2.txt", "20020230\t11\t21\t301")]))
    assert (ok.new_rows, ok.conflicts, ok.loaded, ok.status) == (1, 0, 1, "loaded")
    assert largest_id(store.read("station_obs")) == 7


def test_two_new_versions_in_one_batch_conflict(spark, scratch):
    store = new_store(spark, scratch)
    r = loads.load_observations(
        store, lines_df(spark, [("wx_data/A1.txt", "20000101\t1\t2\t3"), ("wx_data/A1.v2.txt", "20000101\t1\t2\t4")])
    )
    assert (r.new_rows, r.conflicts, r.status) == (2, 1, "refused")


def test_loading_in_parts_equals_loading_at_once(spark, scratch, tmp_path):
    whole = new_store(spark, str(tmp_path / "whole"))
    loads.load_observations(whole, lines_df(spark, FIRST))
    parts = new_store(spark, str(tmp_path / "parts"))
    loads.load_observations(parts, lines_df(spark, FIRST[:3]))
    loads.load_observations(parts, lines_df(spark, FIRST[3:]))
    strip = lambda rows: sorted((r[1:] for r in rows), key=repr)
    assert strip(observations(whole)) == strip(observations(parts))


def test_summary_refresh_adds_then_updates(spark, scratch):
    store = new_store(spark, scratch)
    loads.load_observations(store, lines_df(spark, FIRST))
    first = loads.refresh_summary(store)
    assert (first.adds, first.updates) == (4, 0)
    second = loads.refresh_summary(store)
    assert (second.adds, second.updates) == (0, 4)
    table = {r.year: r for r in store.read("year_summaries").collect()}
    assert set(table) == {None, 1999, 2000, 2001, 2002, 2050}
    assert table[2000].avg_max_temp == pytest.approx(20.0)
    assert table[2000].avg_min_temp == pytest.approx(-10.0)
    assert table[2000].total_precipitation == pytest.approx(1.0)
    assert table[2001].avg_max_temp is None
    assert table[2002].avg_max_temp == pytest.approx(1.2)
    assert table[None].total_precipitation == pytest.approx(3.0)
    assert table[2050].avg_max_temp == 9.0
    assert table[1999].id == 1
    ids = sorted(r.id for r in table.values())
    assert ids == [1, 2, 3, 4, 5, 6]


def test_refresh_writes_nothing_without_observations(spark, scratch):
    store = new_store(spark, scratch)
    before = store.versions("year_summaries")
    r = loads.refresh_summary(store)
    assert (r.adds, r.updates, r.written) == (0, 0, False)
    assert store.versions("year_summaries") == before


def test_yields_keep_revisions_and_reload_adds_nothing(spark, scratch):
    store = new_store(spark, scratch, yield_rows=[(1, 2000, "wheat", 10, "CA")])
    rows = [("yld_data/CA_wheat_x.txt", "2000\t10"), ("yld_data/CA_wheat_x.txt", "2000\t11"), ("yld_data/CA_wheat_x.txt", "2000\t11")]
    r = loads.load_yields(store, lines_df(spark, rows))
    assert (r.offered, r.loaded) == (2, 1)
    assert sorted((x.id, x.k_metric_tons) for x in store.read("crop_yields").collect()) == [(1, 10), (2, 11)]
    assert loads.load_yields(store, lines_df(spark, rows)).loaded == 0


def test_upsert_latest_delivery_wins_and_rerun_changes_nothing(spark, scratch):
    stored = [(7, "A1", D(2000, 1, 1), 1, 1, 1), (8, "A1", D(2000, 1, 2), 2, 2, 2), (9, "A1", None, 5, 5, 5)]
    store = new_store(spark, scratch, obs_rows=stored)
    early, late = dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1)
    lines = spark.createDataFrame(
        [
            ("wx_data/A1.txt", 1, "20000101\t10\t10\t10", early),
            ("wx_data/A1.late.txt", 1, "20000101\t11\t-9999\t11", late),
            ("wx_data/A1.txt", 2, "20000103\t3\t3\t3", early),
            ("wx_data/A1.txt", 3, "bad\t5\t5\t5", early),
            ("wx_data/A1.txt", 4, "bad\t6\t6\t6", early),
        ],
        schemas.LINE,
    )
    loads.upsert_observations(store, lines)
    after = observations(store)
    assert after == [
        (7, "A1", D(2000, 1, 1), 11, None, 11),
        (8, "A1", D(2000, 1, 2), 2, 2, 2),
        (9, "A1", None, 5, 5, 5),
        (10, "A1", D(2000, 1, 3), 3, 3, 3),
        (11, "A1", None, 6, 6, 6),
    ]
    loads.upsert_observations(store, lines)
    assert observations(store) == after


def test_bulk_delete_update_and_year_partitioning(spark, scratch):
    stored = [
        (1, "A1", D(2000, 1, 1), None, None, None),
        (2, "A1", D(2000, 1, 2), 10, 20, 0),
        (3, "A1", None, 10, 10, None),
        (4, "B2", D(2001, 5, 5), None, None, 3),
    ]
    store = new_store(spark, scratch, obs_rows=stored)
    loads.delete_empty(store)
    assert [r[0] for r in observations(store)] == [2, 3, 4]
    loads.blank_inverted(store)
    assert observations(store)[0] == (2, "A1", D(2000, 1, 2), None, None, 0)
    loads.partition_by_year(store)
    path = store.current_path("station_obs")
    back = spark.read.parquet(path)
    assert sorted((r.id, r.year) for r in back.collect()) == [(2, 2000), (3, None), (4, 2001)]
    plan = back.where(F.col("year") == 2001)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_dedupe_keeps_smallest_id(spark, scratch):
    rows = [(5, 2000, "wheat", 10, "CA"), (3, 2000, "wheat", 10, "CA"), (4, 2000, None, None, "CA"), (6, 2000, None, None, "CA"), (7, 2000, "wheat", 11, "CA")]
    store = new_store(spark, scratch, yield_rows=rows)
    loads.dedupe_yields(store)
    assert sorted(r.id for r in store.read("crop_yields").collect()) == [3, 4, 7]


def test_custom_dataset_through_the_generic_pipeline(spark, scratch):
    """A team-defined delivery: station metadata lines 'code<TAB>elevation' keyed by code."""
    from agroclim.functions.parsing import base_name, parse_measure, tab_field
    from agroclim.plans.pipeline import Dataset, load_dataset

    def clean_meta(lines):
        return lines.where(base_name("file_path").endswith(".tsv") & (F.col("line") != "")).select(
            tab_field("line", 0).alias("code"), parse_measure(tab_field("line", 1), None).alias("elevation")
        )

    meta = Dataset("station_meta", "station_meta", ("code", "elevation"), ("id", "code", "elevation"), clean_meta, key=("code",))
    store = TableStore(spark, scratch)
    store.replace("station_meta", spark.createDataFrame([(1, "A1", 10)], "id bigint, code string, elevation int"))
    first = load_dataset(store, meta, lines_df(spark, [("meta/m.tsv", "B2\t20"), ("meta/m.tsv", "B2\t20"), ("meta/m.tsv", "A1\t10"), ("meta/x.txt", "C3\t5")]))
    assert (first.offered, first.new_rows, first.loaded, first.status) == (2, 1, 1, "loaded")
    clash = load_dataset(store, meta, lines_df(spark, [("meta/m.tsv", "A1\t11")]))
    assert (clash.conflicts, clash.status) == (1, "refused")
    assert sorted(tuple(r) for r in store.read("station_meta").collect()) == [(1, "A1", 10), (2, "B2", 20)]


def test_generic_update_and_delete_see_old_values(spark, scratch):
    store = new_store(spark, scratch, obs_rows=[(1, "A1", D(2000, 1, 1), 5, 7, 0), (2, "A1", D(2000, 1, 2), 9, 1, None)])
    # Swap the temperatures of inverted readings: both assignments read the old row.
    loads.update_rows(store, "station_obs", F.col("min_temp") > F.col("max_temp"), {"max_temp": F.col("min_temp"), "min_temp": F.col("max_temp")})
    assert observations(store) == [(1, "A1", D(2000, 1, 1), 7, 5, 0), (2, "A1", D(2000, 1, 2), 9, 1, None)]
    loads.delete_rows(store, "station_obs", F.col("precipitation") == 0)
    assert [r[0] for r in observations(store)] == [2]


def test_marked_ids_are_never_handed_out_again(spark, scratch):
    store = new_store(spark, scratch, obs_rows=[(1, "A1", D(2000, 1, 1), 1, 1, 1), (9, "A1", D(2000, 1, 2), 1, 1, 1)])
    from agroclim.operators.ids import stored_largest_id

    assert store.id_mark("station_obs") is None
    assert stored_largest_id(store, "station_obs") == 9
    store.note_id_mark("station_obs", 5)  # stale, below the real largest id
    assert stored_largest_id(store, "station_obs") == 9
    store.note_id_mark("station_obs", 50)  # reserved by a batch that is not published yet
    assert stored_largest_id(store, "station_obs") == 50
    loads.load_observations(store, lines_df(spark, [("wx_data/B2.txt", "20000101\t1\t2\t3")]))
    assert store.id_mark("station_obs") == 51
    assert [r[0] for r in observations(store)] == [1, 9, 51]


def test_load_after_partitioning_keeps_the_year_layout(spark, scratch):
    store = new_store(spark, scratch, obs_rows=[(1, "A1", D(1999, 5, 5), 1, 1, 1)])
    loads.partition_by_year(store)
    r = loads.load_observations(store, lines_df(spark, FIRST))
    assert (r.loaded, r.status) == (6, "loaded")
    table = store.read("station_obs")
    assert "year" in table.columns
    rows = table.collect()
    assert sorted(x.id for x in rows) == [1, 2, 3, 4, 5, 6, 7]
    assert sorted((x.year for x in rows), key=lambda y: (y is None, y)) == [1999, 2000, 2000, 2000, 2001, 2002, None]
    assert all(x.year == (x.date.year if x.date else None) for x in rows)
    again = loads.load_observations(store, lines_df(spark, FIRST))
    assert again.loaded == 0


def test_partitioned_store_is_pruned_to_the_batch_years(spark, scratch):
    from agroclim.plans.pipeline import STATIONS, prune_to_batch_partitions

    store = new_store(spark, scratch, obs_rows=[(1, "A1", D(1999, 5, 5), 1, 1, 1), (2, "A1", D(2005, 5, 5), 1, 1, 1)])
    loads.partition_by_year(store)
    batch = spark.createDataFrame([(D(2005, 1, 1), 1, 2, 3, "A1"), (None, 1, 2, 3, "A1")], schemas.OBSERVATION)
    pruned = prune_to_batch_partitions(store.read("station_obs"), STATIONS, batch)
    assert sorted(r.id for r in pruned.collect()) == [2]
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "year" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_full_refresh_twice(spark, scratch):
    store = new_store(spark, scratch, yield_rows=[(1, 2000, "wheat", 10, "CA")])
    stations = lines_df(spark, FIRST)
    crops = lines_df(spark, [("yld_data/CA_wheat_x.txt", "2000\t10"), ("yld_data/CA_wheat_x.txt", "2001\t12")])
    first = loads.run_full_refresh(store, stations, crops)
    assert first == [
        ("observations", "loaded", 6, 6, None),
        ("yields", "loaded", 2, 1, None),
        ("summary", "refreshed", None, 4, 0),
    ]
    second = loads.run_full_refresh(store, stations, crops)
    assert second == [
        ("observations", "loaded", 6, 0, None),
        ("yields", "loaded", 2, 0, None),
        ("summary", "refreshed", None, 0, 4),
    ]
    refused = loads.run_full_refresh(store, lines_df(spark, [("wx_data/A1.txt", "20000101\t1\t1\t1")]), crops)
    assert [r[1] for r in refused] == ["refused", "skipped", "skipped"]


def test_every_maintenance_job_keeps_the_year_layout(spark, scratch):
    later = [("wx_data/C3.txt", "20030101\t1\t2\t3"), ("wx_data/C3.txt", "20000101\t1\t2\t3")]
    jobs = [loads.blank_inverted, loads.delete_empty, lambda s: loads.upsert_observations(s, lines_df(spark, FIRST[2:]))]
    for number, job in enumerate(jobs):
        store = new_store(spark, f"{scratch}/{number}", obs_rows=[(1, "A1", D(1999, 5, 5), 1, 2, 1), (2, "A1", D(2001, 5, 5), 3, 2, 1)])
        loads.partition_by_year(store)
        job(store)
        held = {r[1:3] for r in observations(store)}
        assert store.partition_columns("station_obs") == ["year"]
        assert loads.load_observations(store, lines_df(spark, later)).loaded == 2
        assert {r[1:3] for r in observations(store)} == held | {("C3", D(2003, 1, 1)), ("C3", D(2000, 1, 1))}
        assert loads.load_observations(store, lines_df(spark, later)).loaded == 0


def test_a_year_stored_twice_is_one_year(spark, scratch):
    store = new_store(spark, scratch, obs_rows=[(1, "A1", None, 100, 50, 10), (2, "A1", D(2000, 5, 5), 100, 50, 10)])
    schema = "id bigint, year int, avg_max_temp double, avg_min_temp double, total_precipitation double"
    store.replace("year_summaries", spark.createDataFrame([(4, None, 1.0, 1.0, 1.0), (3, None, 2.0, 2.0, 2.0)], schema))
    refreshed = loads.refresh_summary(store)
    assert (refreshed.adds, refreshed.updates) == (1, 1)
    rows = sorted((r["id"], r["year"], r["avg_max_temp"]) for r in store.read("year_summaries").collect())
    assert rows == [(3, None, 10.0), (5, 2000, 10.0)]
    assert [(r["adds"], r["updates"]) for r in store.read(loads.REFRESHES).collect()] == [(1, 1)]


def test_earlier_bad_lines_stay_in_quarantine(spark, scratch):
    store = new_store(spark, scratch)
    for _ in range(2):
        loads.load_observations(store, lines_df(spark, [("wx_data/A1.txt", "20000101\t30\r\t2\t3")]))
    loads.load_observations(store, lines_df(spark, [("wx_data/B2.txt", "nonsense")]))
    rows = store.read("station_line_quarantine").collect()
    assert sorted((r["file_path"], r["reason"]) for r in rows) == [("wx_data/A1.txt", "bad_value"), ("wx_data/B2.txt", "bad_date")]
    assert observations(store)[0][3] is None
