"""Jobs that stop half-way, and tables used through several handles."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeops.operators.incremental import IncrementalTable
from lakeops.operators.versioned import VersionedTable
from lakeops.plans.corrections import merge_corrections
from lakeops.plans.weather import rain_days_by_station, readings_sample

REQUESTS = (
    "correction_id long, station_id string, date date, column_name string, op string, value int, "
    "requested_at timestamp, requested_by string, note string"
)


def test_cut_off_ahead_of_the_data_loses_no_row(spark, tmp_path):
    day = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame([(1, day), (2, day + dt.timedelta(1))], "id long, loaded_at timestamp")
    table = IncrementalTable(spark, str(tmp_path / "t"))
    assert table.append_since_mark(rows.where("id = 1"), day + dt.timedelta(9)) == 1
    assert table.append_since_mark(rows, day + dt.timedelta(9)) == 1
    assert table.append_since_mark(rows, day + dt.timedelta(9)) == 0
    assert sorted(r.id for r in table.read(rows.schema).collect()) == [1, 2]


def test_merge_stopped_after_the_commit_applies_once(spark, odd, tmp_path, monkeypatch):
    readings = spark.read.parquet(f"{odd}/readings.parquet").where("tempAvg is not null and station_id is not null and date is not null")
    one = readings.limit(1).collect()[0]
    table = VersionedTable(spark, str(tmp_path / "table with space"))
    table.create_or_replace(spark.createDataFrame([one], readings.schema))
    when = dt.datetime(2025, 1, 1)
    request = (1, one.station_id.decode(), one.date, "tempAvg", "add", 10, when, "me", None)
    bad = (2, one.station_id.decode(), one.date, "colour", "add", 10, when, "me", None)
    corrections = spark.createDataFrame([request, bad], REQUESTS)
    commit = table._commit

    def stop_before(*args, **kwargs):
        raise RuntimeError("stopped")

    def stop_after(*args, **kwargs):
        commit(*args, **kwargs)
        raise RuntimeError("stopped")

    for stop in (stop_before, stop_after):
        monkeypatch.setattr(table, "_commit", stop)
        with pytest.raises(RuntimeError):
            merge_corrections(table, corrections, str(tmp_path / "rejected"))
    monkeypatch.setattr(table, "_commit", commit)
    assert merge_corrections(table, corrections, str(tmp_path / "rejected")) is None
    assert [r.tempAvg for r in table.read().collect()] == [one.tempAvg + 10]
    assert [r.correction_id for r in spark.read.parquet(str(tmp_path / "rejected")).collect()] == [2]


def test_handles_see_each_others_versions(spark, tmp_path):
    a, b = (VersionedTable(spark, str(tmp_path / "t")) for _ in range(2))
    ids = [a.create_or_replace(spark.range(3)), b.create_or_replace(spark.range(5)), a.create_or_replace(spark.range(9), sort_by=["id"])]
    assert ids == [1, 2, 3]
    assert a.read().count() == b.read().count() == 9
    b.update({"id": "id + 100"}, "id = 8")
    assert sorted(r.id for r in a.read().collect()) == [*range(8), 108]


def test_sample_does_not_depend_on_the_splits(spark, small):
    found = []
    for size in ("128m", "100k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        sample = readings_sample(spark.read.parquet(f"{small}/readings.parquet"), 0.1)
        found.append(sorted(map(str, sample.select("station_id", "date", "loaded_at").collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    total = spark.read.parquet(f"{small}/readings.parquet").count()
    assert found[0] == found[1] and 0.07 < len(found[0]) / total < 0.13


def test_readings_of_any_year_count(spark, small):
    readings = spark.read.parquet(f"{small}/readings.parquet").withColumn("date", F.date_add("date", 15_000))
    counted = rain_days_by_station(readings).agg(F.sum("rows")).first()[0]
    assert counted == readings.where("station_id is not null and date is not null").count()


def test_sample_of_a_partitioned_table_stays_near_its_share(spark, tmp_path):
    spark.range(40_000).withColumn("part", F.col("id") % 40).repartition(1).write.partitionBy("part").parquet(f"{tmp_path}/rows")
    table = spark.read.parquet(f"{tmp_path}/rows")
    for seed in range(4):
        assert abs(readings_sample(table, 0.1, seed).count() - 4_000) < 5 * 60
