"""Raw delivered files, the snapshot store and JDBC tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from agroclim.operators import clean
from agroclim.sources import jdbc
from agroclim.sources.store import TableStore

D = dt.date


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)


def test_store_replace_is_one_step(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.replace("t", spark.range(3))
    first = store.current_path("t")
    # The new snapshot reads the current one: the old copy stays until the new one is complete.
    store.replace("t", store.read("t").withColumn("id", F.col("id") * 10))
    assert store.current_path("t") != first
    assert sorted(r.id for r in store.read("t").collect()) == [0, 10, 20]
    assert sorted(r.id for r in spark.read.parquet(first).collect()) == [0, 1, 2]
    # A snapshot folder without its completion marker is never read.
    os.makedirs(str(tmp_path / "store" / "t" / "snapshot-000009"))
    assert store.versions("t") == [1, 2]
    store.append("t", spark.range(1))
    assert store.read("t").count() == 4


@pytest.mark.parametrize("partition_by", [[], ["year"]])
def test_store_starts_from_existing_files(spark, tmp_path, partition_by):
    origin = str(tmp_path / "old table.parquet")
    spark.sql("SELECT id, CAST(2000 + id AS INT) AS year FROM range(3)").write.partitionBy(*partition_by).parquet(origin)
    before = sorted(os.listdir(origin))
    store = TableStore(spark, str(tmp_path / "store"))
    store.start_from("t", origin)
    assert store.partition_columns("t") == partition_by
    assert store.read("t").count() == 3
    store.append("t", spark.sql("SELECT 7L AS id, 2001 AS year"))
    store.start_from("t", origin)
    assert sorted((r["id"], r["year"]) for r in store.read("t").collect()) == [(0, 2000), (1, 2001), (2, 2002), (7, 2001)]
    store.replace("t", store.read("t").where("year = 2001"))
    assert sorted(r["id"] for r in store.read("t").collect()) == [1, 7]
    assert store.partition_columns("t") == partition_by
    assert sorted(os.listdir(origin)) == before


def test_jdbc_round_trip_with_parallel_read(spark):
    url = "jdbc:derby:memory:agroclim_test;create=true"
    rows = [(i, f"S{i % 3}", D(2000, 1, 1 + i % 28), i * 10) for i in range(1, 41)]
    df = spark.createDataFrame(rows, "id bigint, station_code string, date date, max_temp int")
    jdbc.write_jdbc_table(df, url, "obs", "overwrite", column_types="station_code VARCHAR(32)")
    back = jdbc.read_jdbc_table(spark, url, "obs", partition_column="id", lower_bound=1, upper_bound=40, num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_broadcast_only_when_measured_small(spark):
    from agroclim.operators.sizing import broadcast_if_small

    keys = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    hinted = big.join(broadcast_if_small(keys, byte_limit=1000), "k", "left_semi")
    assert "BroadcastHashJoin" in hinted._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plain = big.join(broadcast_if_small(keys, byte_limit=100), "k", "left_semi")
        assert "BroadcastHashJoin" not in plain._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
