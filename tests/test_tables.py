import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeops.operators.versioned import ExpiredSnapshotError, UnknownSnapshotError, VersionedTable
from lakeops.plans import tables, tables_sql
from tests.oracle import assert_same, duck

CASES = [
    ("run_cold_correction", "COLD_CORRECTION_SQL"),
    ("run_table_create_or_replace", "TABLE_CREATE_OR_REPLACE_SQL"),
    ("run_table_update", "TABLE_UPDATE_SQL"),
    ("run_table_time_travel", "EXTREME_COLD_TEXT_SQL"),
    ("run_table_rollback", "EXTREME_COLD_TEXT_SQL"),
    ("run_apply_corrections", "APPLY_CORRECTIONS_SQL"),
    ("run_corrections_rejected", "CORRECTIONS_REJECTED_SQL"),
    ("run_correction_outcome_by_requester", "CORRECTION_OUTCOME_BY_REQUESTER_SQL"),
    ("run_version_diff", "VERSION_DIFF_SQL"),
    ("run_user_erasure", "USER_ERASURE_SQL"),
    ("run_table_maintenance", "TABLE_MAINTENANCE_SQL"),
]


@pytest.mark.parametrize("fn,sql", CASES)
def test_matches_check_sql(spark, odd, fn, sql):
    df = getattr(tables, fn)(spark, odd)
    assert_same(df, duck(odd), getattr(tables_sql, sql))


def test_history_laws(spark, odd):
    rows = tables.run_table_history(spark, odd).orderBy("snapshot_id").collect()
    assert [r["operation"] for r in rows] == ["create_or_replace", "update", "rollback"]
    assert rows[0]["parent_id"] is None
    for prev, cur in zip(rows, rows[1:]):
        assert cur["parent_id"] == prev["snapshot_id"]
        assert cur["made_current_at"] > prev["made_current_at"]


def test_current_snapshot_is_last_history_entry(spark, odd):
    (row,) = tables.run_current_snapshot(spark, odd).collect()
    assert row["snapshot_id"] == 2


def make_table(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "t"))
    # made-up cold readings around the limit, with a repeated row and NULLs
    df = spark.createDataFrame(
        [(bytearray(b"AYM00089606"), dt.date(1997, 7, 27), -825),
         (bytearray(b"AYM00089606"), dt.date(1997, 7, 27), -825),
         (bytearray(b"AYM00089606"), dt.date(1997, 7, 28), -820),
         (None, None, -900), (bytearray(b"AYM00089606"), dt.date(1997, 7, 27), None)],
        "station_id binary, date date, tempAvg int")
    return t, df


def test_update_semantics(spark, tmp_path):
    t, df = make_table(spark, tmp_path)
    v1 = t.create_or_replace(df)
    t.update(*tables.station_day_update("AYM00089606", "1997-07-27", 10))
    after = sorted((r[2] is None, r[2]) for r in t.read().collect())
    assert after == [(False, -900), (False, -820), (False, -815), (False, -815), (True, None)]
    assert t.read(v1).count() == 5
    with pytest.raises(UnknownSnapshotError):
        t.read(99)
    with pytest.raises(ValueError):
        t.update({"nope": "1"}, "true")


def test_failed_write_keeps_current_version(spark, tmp_path):
    t, df = make_table(spark, tmp_path)
    t.create_or_replace(df)
    bad = df.select((F.col("tempAvg") / F.lit(0)).cast("int").alias("tempAvg")).where(
        F.raise_error("boom").isNull())
    with pytest.raises(Exception):
        t.create_or_replace(bad)
    assert t.read().count() == 5
    assert t.history().count() == 1


def test_merge_rerun_applies_nothing_twice(spark, odd, tmp_path):
    from lakeops.plans.corrections import merge_corrections
    t = VersionedTable(spark, str(tmp_path / "r"))
    t.create_or_replace(spark.read.parquet(f"{odd}/readings.parquet"))
    corr = spark.read.parquet(f"{odd}/corrections.parquet")
    first = merge_corrections(t, corr, str(tmp_path / "rej"))
    again = merge_corrections(t, corr, str(tmp_path / "rej"))
    assert first == 2 and again is None
    assert t.current_snapshot_id() == 2


def test_update_rewrites_only_touched_files(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "cow"))
    rows = [(bytearray(f"ST{i % 8:09d}".encode()), dt.date(2000, 1, 1 + i % 28), i) for i in range(400)]
    df = spark.createDataFrame(rows, "station_id binary, date date, tempAvg int").repartition(8, "station_id")
    v1 = t.create_or_replace(df)
    files_before = t.read().inputFiles()
    assert len(files_before) >= 2
    t.update({"tempAvg": "tempAvg + 10"}, "CAST(station_id AS STRING) = 'ST000000003' AND date = DATE '2000-01-04'")
    paths = t.snapshot_paths()
    untouched = [p for p in paths if p in files_before]
    assert len(untouched) == len(files_before) - 1 and len(paths) == len(untouched) + 1
    before = {(bytes(r[0]), r[1], r[2]) for r in t.read(v1).collect()}
    after = {(bytes(r[0]), r[1], r[2]) for r in t.read().collect()}
    assert len(after) == len(before) == 400
    changed = after - before
    assert changed and all(s == b"ST000000003" and d == dt.date(2000, 1, 4) for s, d, _ in changed)
    nothing = t.update({"tempAvg": "tempAvg + 1"}, "date = DATE '1990-01-01'")
    assert sorted(t.read(nothing).collect()) == sorted(t.read(nothing - 1).collect())
    rolled = t.rollback(v1)
    assert t.snapshot_paths(rolled) == t.snapshot_paths(v1)


def test_diff_of_differing_files_equals_full_diff(spark, odd, tmp_path):
    from lakeops.plans.corrections import merge_corrections, version_diff
    t = VersionedTable(spark, str(tmp_path / "d"))
    v1 = t.create_or_replace(spark.read.parquet(f"{odd}/readings.parquet").repartition(8))
    merge_corrections(t, spark.read.parquet(f"{odd}/corrections.parquet"), str(tmp_path / "rej"))
    full = spark_rows_of(version_diff(t.read(v1), t.read()))
    assert full and spark_rows_of(tables.diff_versions(t, v1)) == full
    assert spark_rows_of(tables.diff_versions(t, v1, v1)) == {}


def spark_rows_of(df):
    from tests.oracle import spark_rows
    return dict(spark_rows(df))


def test_current_corrected_keeps_one_row_per_station_day(spark, odd):
    from lakeops.plans import weather_sql
    df = tables.run_readings_current_corrected(spark, odd)
    assert_same(df.select("station_id", "date", "loaded_at"), duck(odd), weather_sql.READINGS_DEDUP_KEYS_SQL)
    current = spark.read.parquet(f"{odd}/readings.parquet")
    from lakeops.plans.weather import readings_dedup
    base = readings_dedup(current)
    fixed = ["station_id", "date", "percentDailySun", "averageWindSpeed", "maxWindSpeed", "weatherType",
             "name", "loaded_at"]
    assert df.select(*fixed).exceptAll(base.select(*fixed)).count() == 0
    assert df.exceptAll(base).count() > 0


def files_under(path):
    return {f for f in path.rglob("*.parquet")}


def test_erasure_leaves_no_readable_copy(spark, tmp_path):
    # made-up users: 7 is erased, also under a zero-padded key; 77 and the odd keys stay
    events = spark.createDataFrame([(i % 4 + 5, i) for i in range(40)] + [(None, 99), (None, 99)], "user_id long, n int")
    store = spark.createDataFrame([(k,) for k in ("user:7", "user:007", "user:77", "user:7 ", "user:7\n", "7")], "key string")
    held = [VersionedTable(spark, str(tmp_path / n)) for n in ("events", "profiles", "updates")]
    without = held[0].create_or_replace(events.where("user_id = 5"))
    first = held[0].append(events.where("user_id IS NULL OR user_id <> 5").repartition(3, "user_id"))
    for table in held[1:]:
        table.create_or_replace(store)
    users = spark.createDataFrame([(7,), (12345,), (7,), (None,)], "user_id long")
    assert tables.erase_users(users, *held) == {"events": 10, "profiles": 2, "profile_updates": 2}
    want = sorted(events.where("user_id IS NULL OR user_id <> 7").collect(), key=str)
    assert sorted(held[0].read().collect(), key=str) == want
    assert {r[0] for r in held[1].read().collect()} == {"user:77", "user:7 ", "user:7\n", "7"}
    assert held[0].read(without).count() == 10
    with pytest.raises(ExpiredSnapshotError):
        held[0].read(first)
    with pytest.raises(ExpiredSnapshotError):
        held[0].rollback(first)
    for file in files_under(tmp_path / "events" / "data"):
        assert spark.read.parquet(str(file)).where("user_id = 7").isEmpty()
    commits = held[0].history().count()
    assert tables.erase_users(users, *held) == {"events": 0, "profiles": 0, "profile_updates": 0}
    assert held[0].history().count() == commits


def test_compaction_deletes_only_what_the_object_wrote(spark, tmp_path):
    place = str(tmp_path / "t")
    earlier = VersionedTable(spark, place)
    earlier.create_or_replace(spark.range(100).repartition(5))
    earlier.create_or_replace(spark.range(200).repartition(5))
    later = VersionedTable(spark, place)
    foreign = tmp_path / "t" / "data" / "notes.parquet"
    foreign.write_text("not written by the table")
    before = files_under(tmp_path / "t" / "data")
    newest = later.compact(1)
    assert later.readable_snapshot_ids() == [newest] and later.read().count() == 200
    assert before < files_under(tmp_path / "t" / "data")
    assert len(later.unneeded()) == 2
    later.append(spark.range(5))
    later.compact(1)
    assert len(later.unneeded()) == 2 and later.read().count() == 205
    assert foreign.exists()
    with pytest.raises(ValueError):
        later.compact(0)
