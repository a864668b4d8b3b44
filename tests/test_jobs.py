import datetime as dt
import logging

from lakeops.jobs import cold_correction, dataset_profile, enrich_events, rain_days
from lakeops.operators.versioned import VersionedTable
from lakeops.sources.parquet import ObjectStore


def test_rain_days_job_counts_rows_not_days(spark, tmp_path, caplog):
    rows = [
        (bytearray(b"ASM00094998"), dt.date(2022, 7, 30), 31, 12),
        (bytearray(b"ASM00094998"), dt.date(2022, 7, 30), 31, 12),
        (bytearray(b"ASM00094998"), dt.date(2022, 7, 31), 28, 0),
        (bytearray(b"ASM00094998"), dt.date(2022, 8, 1), None, None),
        (bytearray(b"ASM00094998"), dt.date(2022, 8, 2), 35, 1),
        (bytearray(b"ASM00094998 "), dt.date(2022, 8, 2), 35, 5),
        (bytearray(b"ASM00094998"), dt.date(2022, 8, 3), 30, 40),
        (None, None, -900, None),
    ]
    path = str(tmp_path / "w")
    spark.createDataFrame(rows, "station_id binary, date date, tempAvg int, precipitation int").write.parquet(path)
    caplog.set_level(logging.INFO, logger="lakeops")
    rain_days.main(["--path", path, "--station", "ASM00094998",
                    "--dates", "2022-07-30", "2022-07-31", "2022-08-01", "2022-08-02"])
    assert "Rain days: 3" in caplog.text


def test_profile_and_correction_jobs(spark, odd, tmp_path, caplog):
    caplog.set_level(logging.INFO, logger="lakeops")
    dataset_profile.main(["--path", f"{odd}/readings.parquet"])
    assert "Columns len: 16" in caplog.text and "Field 16: loaded_at timestamp" in caplog.text
    cold_correction.main(["--path", f"{odd}/readings.parquet", "--table", str(tmp_path / "t"),
                          "--station", "AYZ00000001", "--date", "2014-07-21", "--delta", "10"])
    assert "corrected version: " in caplog.text


def test_correction_job_changes_one_reading_of_many(spark, tmp_path):
    rows = [(bytearray(b"AYM00000001"), dt.date(1990, 1, 1) + dt.timedelta(i), -900 - i % 50, dt.datetime(2024, 1, 1)) for i in range(10_500)]
    path, location = str(tmp_path / "w"), str(tmp_path / "cold table")
    spark.createDataFrame(rows, "station_id binary, date date, tempAvg int, loaded_at timestamp").write.parquet(path)
    cold_correction.main(["--path", path, "--table", location, "--station", "AYM00000001", "--date", "1990-01-03", "--delta", "10"])
    table = VersionedTable(spark, location)
    first, second = (table.read(v) for v in (1, 2))
    assert first.count() == second.count() == 10_500
    (before,), (after,) = first.exceptAll(second).select("tempAvg").collect(), second.exceptAll(first).select("tempAvg").collect()
    assert (before.tempAvg, after.tempAvg) == (-902, -892)


def test_object_store_secret_stays_out_of_repr():
    s = ObjectStore("http://store:9000", "made-up-access", "made-up-secret")  # invented credentials
    assert "made-up-secret" not in repr(s)
    assert s.options()["fs.s3a.secret.key"] == "made-up-secret"


def test_enrichment_job_commits_every_event_once(spark, tmp_path):
    events, store, output = (str(tmp_path / name) for name in ("events", "store", "enriched"))
    users = [1, 1, 2, 3, None]
    spark.createDataFrame([(i, u, 1.5 * i) for i, u in enumerate(users)], "event_id long, user_id long, amount double").write.parquet(events)
    profiles = [("user:1", {"country": "FR", "segment": "pro"}), ("user:2", {"country": "DE"})]
    spark.createDataFrame(profiles, "key string, attrs map<string,string>").write.parquet(store)
    for _ in range(2):
        enrich_events.main(["--events", events, "--store", store, "--output", output])
    rows = VersionedTable(spark, output).read().select("event_id", "country", "segment").collect()
    assert sorted(map(tuple, rows)) == [(0, "FR", "pro"), (1, "FR", "pro"), (2, "DE", None), (3, None, None), (4, None, None)]
