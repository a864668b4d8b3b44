import pytest

from lakeops.plans import weather, weather_sql
from tests.oracle import assert_same, duck

CASES = [
    ("run_rain_days", "RAIN_DAYS_SQL"),
    ("run_station_readings", "STATION_READINGS_SQL"),
    ("run_extreme_cold", "EXTREME_COLD_SQL"),
    ("run_dataset_profile", "DATASET_PROFILE_SQL"),
    ("run_rain_days_by_station", "RAIN_DAYS_BY_STATION_SQL"),
    ("run_monthly_station_climate", "MONTHLY_STATION_CLIMATE_SQL"),
    ("run_station_temperature_trend", "STATION_TEMPERATURE_TREND_SQL"),
    ("run_station_extremes", "STATION_EXTREMES_SQL"),
    ("run_country_daily_precip", "COUNTRY_DAILY_PRECIP_SQL"),
    ("run_rolling_precip_7d", "ROLLING_PRECIP_7D_SQL"),
    ("run_longest_dry_spell", "LONGEST_DRY_SPELL_SQL"),
    ("run_heat_wave_runs", "HEAT_WAVE_RUNS_SQL"),
    ("run_temperature_anomaly", "TEMPERATURE_ANOMALY_SQL"),
    ("run_station_coverage", "STATION_COVERAGE_SQL"),
    ("run_gap_dates", "GAP_DATES_SQL"),
    ("run_column_null_profile", "COLUMN_NULL_PROFILE_SQL"),
    ("run_yearly_station_summary", "YEARLY_STATION_SUMMARY_SQL"),
    ("run_frost_days_per_year", "FROST_DAYS_PER_YEAR_SQL"),
    ("run_snow_season_bounds", "SNOW_SEASON_BOUNDS_SQL"),
    ("run_temp_by_elevation_band", "TEMP_BY_ELEVATION_BAND_SQL"),
    ("run_conflicting_revisions", "CONFLICTING_REVISIONS_SQL"),
    ("run_cold_counts_by_country_decade", "COLD_COUNTS_BY_COUNTRY_DECADE_SQL"),
    ("run_coldest_readings_top10", "COLDEST_READINGS_TOP10_SQL"),
    ("run_readings_quarantine", "QUARANTINE_REASON_SQL"),
]


@pytest.mark.parametrize("fn,sql", CASES)
def test_matches_check_sql(spark, odd, fn, sql):
    df = getattr(weather, fn)(spark, odd)
    assert_same(df, duck(odd), getattr(weather_sql, sql))


@pytest.mark.parametrize("fn", ["run_land_dataset", "run_readings_incremental_append"])
def test_lake_copies_hold_exactly_the_input(spark, odd, fn):
    df = getattr(weather, fn)(spark, odd)
    assert df.schema == spark.read.parquet(f"{odd}/readings.parquet").schema
    assert_same(df, duck(odd), "SELECT * FROM readings")


def test_incremental_rerun_and_crash_leave_no_duplicates(spark, odd, tmp_path):
    import datetime as dt
    from lakeops.operators.incremental import IncrementalTable
    src = spark.read.parquet(f"{odd}/readings.parquet")
    t = IncrementalTable(spark, str(tmp_path / "inc"))
    cut = dt.datetime(2005, 1, 1, tzinfo=dt.timezone.utc)
    first = t.append_since_mark(src, cut)
    assert t.append_since_mark(src, cut) == 0
    # a run that wrote data but stopped before committing is ignored
    src.limit(5).write.parquet(str(tmp_path / "inc" / "data" / "run-orphan"))
    rest = t.append_since_mark(src, None)
    assert first + rest == src.count()
    assert_same(t.read(src.schema), duck(odd), "SELECT * FROM readings")


def test_land_dataset_replaces_and_keeps_schema_when_empty(spark, odd, tmp_path):
    from lakeops.sources.parquet import land_dataset
    src = spark.read.parquet(f"{odd}/readings.parquet")
    target = str(tmp_path / "landed")
    land_dataset(src, target)
    again = land_dataset(src, target)
    assert again.count() == src.count()
    empty = land_dataset(src.limit(0), target, sort_by=["weatherType"])
    assert empty.count() == 0 and empty.schema == src.schema


def test_schema_listing_names_stored_types(spark, odd):
    rows = [tuple(r) for r in weather.run_schema_listing(spark, odd).orderBy("position").collect()]
    assert rows[0] == (1, "station_id", "binary", True)
    assert rows[2] == (3, "tempAvg", "int", True)
    assert rows[12] == (13, "location", "struct<latitude:double,longitude:double>", True)
    assert rows[13][2] == "float" and rows[15] == (16, "loaded_at", "timestamp", True)
    assert len(rows) == 16
    empty = weather.schema_listing(spark.read.parquet(f"{odd}/readings.parquet").limit(0))
    assert [tuple(r) for r in empty.orderBy("position").collect()] == rows


def test_sample_row_is_an_input_row(spark, odd):
    sample = weather.run_sample_row(spark, odd)
    src = spark.read.parquet(f"{odd}/readings.parquet")
    assert sample.count() == 1 and sample.columns == src.columns
    assert sample.exceptAll(src).count() == 0
    assert weather.sample_row(src.limit(0)).collect() == []


def test_sample_size_within_bounds_and_reproducible(spark, odd):
    import math
    n = spark.read.parquet(f"{odd}/readings.parquet").count()
    a = weather.run_readings_sample(spark, odd)
    k = a.count()
    f = 0.01
    assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    from tests.oracle import spark_rows
    assert spark_rows(a) == spark_rows(weather.run_readings_sample(spark, odd))


def test_dedup_keeps_latest_revision_per_station_day(spark, odd):
    df = weather.run_readings_dedup(spark, odd)
    assert_same(df.select("station_id", "date", "loaded_at"), duck(odd), weather_sql.READINGS_DEDUP_KEYS_SQL)


def test_landing_again_keeps_earlier_content_readable(spark, odd, tmp_path):
    from lakeops.operators.versioned import VersionedTable
    from lakeops.sources.parquet import land_dataset, read_landed
    src = spark.read.parquet(f"{odd}/readings.parquet")
    target = str(tmp_path / "lake" / "readings")
    land_dataset(src.limit(10), target)
    land_dataset(src, target)
    assert read_landed(spark, target).count() == src.count()
    assert VersionedTable(spark, target).read(1).count() == 10


def test_quarantine_tables_share_out_all_rows(spark, odd, tmp_path):
    readings = spark.read.parquet(f"{odd}/readings.parquet")
    clean, faulty = str(tmp_path / "clean"), str(tmp_path / "faulty")
    weather.write_quarantine(readings, clean, faulty)
    clean, faulty = spark.read.parquet(clean), spark.read.parquet(faulty)
    assert clean.columns == readings.columns
    assert weather.quarantine_reason(clean).where("reason is not null").isEmpty()
    assert not faulty.isEmpty() and faulty.where("reason is null").isEmpty()
    assert clean.unionByName(faulty.drop("reason")).exceptAll(readings).isEmpty()
    assert clean.count() + faulty.count() == readings.count()
