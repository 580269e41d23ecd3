"""Loading a delivery that only a description defines."""

import datetime as dt

from agroclim.plans import custom
from agroclim.plans.custom import REPORTS, Description, Field, load_described
from agroclim.sources.store import TableStore


def test_description_loads_once(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "soil.v2.txt").write_text("1\t20010203\t2.5\n1\t20010203\t2.5\n2\tsoon\t-9999\n\nx\t20010204\t1e2\n3\n")
    (folder / "notes.csv").write_text("7\t20010203\t1\n")
    fields = (Field("probe", "bigint"), Field("day", "date"), Field("moisture", "double", missing=-9999))
    soil = Description("soil", str(folder), fields, "kind", "soil_readings")
    store = TableStore(spark, str(tmp_path / "store"))
    assert (load_described(store, soil).loaded, load_described(store, soil).loaded) == (4, 0)
    table = {(r.probe, r.day, r.moisture, r.kind) for r in store.read("soil_readings").collect()}
    assert table == {
        (1, dt.date(2001, 2, 3), 2.5, "soil"), (2, None, None, "soil"), (None, dt.date(2001, 2, 4), 100.0, "soil"), (3, None, None, "soil"),
    }
    assert sorted(r.loaded for r in store.read(REPORTS).collect()) == [0, 4]


def test_large_file_is_shared_by_tasks(spark, tmp_path, monkeypatch):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/soil.txt").write_text("".join(f"{i}\n" for i in range(20_000)))
    scans, load = [], custom.load_dataset
    monkeypatch.setattr(custom, "load_dataset", lambda store, dataset, lines: scans.append(lines) or load(store, dataset, lines))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        soil = Description("soil", str(tmp_path / "in"), (Field("probe", "bigint"),), "kind", "soil_readings")
        assert load_described(TableStore(spark, str(tmp_path / "store")), soil).loaded == 20_000
        assert scans[0].rdd.getNumPartitions() > 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
