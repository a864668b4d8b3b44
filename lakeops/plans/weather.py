"""Weather jobs over daily station readings.

Conventions shared by the station reports: the station is the binary ``station_id``
read as UTF-8 text, unchanged (a trailing space makes another station); rows with a
NULL station or date are left out; every row counts, repeats and revisions included.

Per-station sequences (runs, rolling sums, year-over-year changes) are computed on
the station-day or station-year grain, which is bounded by the fixed reporting span
whatever the number of raw rows, so a window over one station stays small even for
a station holding a large share of the table.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeops.functions.expressions import key_equals, on_dates, station_text
from lakeops.operators.dedup import latest_per_key
from lakeops.operators.incremental import IncrementalTable
from lakeops.operators.joins import lookup_join
from lakeops.operators.profile import (
    column_null_profile,
    count_where,
    dataset_profile,
    describe_schema,
    ranked_top,
)
from lakeops.operators.runs import day_number, runs
from lakeops.session import fresh_location
from lakeops.sources.parquet import land_dataset, read_table

# Standard parameters of the core jobs: the rain-days station and dates, the extreme-cold
# limit in tenths of a degree, and the station-day corrected by +1.0 degree.
RAIN_STATION = "ASM00094998"
RAIN_DATES = ("2022-07-30", "2022-07-31", "2022-08-01", "2022-08-02")
EXTREME_COLD_LIMIT = -820
COLD_FIX_STATION = "AYM00089606"
COLD_FIX_DATE = "1997-07-27"
COLD_FIX_DELTA = 10

# The span the readings cover; used as the default reporting range.

MEASURE_COLUMNS = ("tempAvg", "tempMax", "tempMin", "precipitation", "snowfall", "snowDepth")


def keyed_readings(readings: DataFrame) -> DataFrame:
    """Readings with station text in ``station``; NULL station or date rows dropped."""
    return readings.where(F.col("station_id").isNotNull() & F.col("date").isNotNull()).withColumn(
        "station", station_text("station_id")
    )


def station_days(readings: DataFrame, **aggs) -> DataFrame:
    """One row per (station text, date) with the given aggregates of its rows
    (its row count, ``rows``, when none are given)."""
    if not aggs:
        aggs = {"rows": F.count(F.lit(1))}
    return keyed_readings(readings).groupBy("station", "date").agg(
        *[agg.alias(name) for name, agg in aggs.items()]
    )


# -- the core jobs --------------------------------------------------------------------
def extreme_cold(readings: DataFrame, limit: int = EXTREME_COLD_LIMIT) -> DataFrame:
    """Readings at or below ``limit`` (tenths of a degree): station_id, date, tempAvg."""
    return readings.select("station_id", "date", "tempAvg").where(F.col("tempAvg") <= limit)


def station_readings(readings: DataFrame, station: str, dates: Sequence) -> DataFrame:
    """One station's readings on listed dates, station id shown as text.

    Both predicates compare stored types (bytes, dates), so they reach the scan.
    """
    return readings.where(key_equals("station_id", station) & on_dates("date", dates)).select(
        "date", station_text("station_id").alias("station_id"), "tempAvg", "precipitation"
    )


def rain_days(readings: DataFrame, station: str, dates: Sequence) -> DataFrame:
    """Selected readings with precipitation > 0, counted as rows (not days)."""
    selected = station_readings(readings, station, dates)
    return count_where(selected, F.col("precipitation") > 0, "rain_days")


def profile(readings: DataFrame) -> DataFrame:
    """Column names and count, row count and date range of the table, in one scan."""
    return dataset_profile(readings, "date")


def schema_listing(readings: DataFrame) -> DataFrame:
    return describe_schema(readings)


def sample_row(readings: DataFrame) -> DataFrame:
    """At most one row of the table, all columns as stored."""
    return readings.limit(1)


# -- station reports ------------------------------------------------------------------
def rain_days_by_station(readings: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Rows, rainy rows and rainy dates per station over ``start``..``end`` inclusive, by
    default over all dates.

    Distinct rainy dates are counted on the station-day grain (first aggregation),
    so no distinct-count state per station is needed.
    """
    rows = keyed_readings(readings)
    if start is not None:
        rows = rows.where(F.col("date") >= start)
    if end is not None:
        rows = rows.where(F.col("date") <= end)
    days = rows.groupBy("station", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("precipitation") > 0, 1)).alias("rainy_rows"),
    )
    return days.groupBy(F.col("station").alias("station_id")).agg(
        F.sum("rows").alias("rows"),
        F.sum("rainy_rows").alias("rainy_rows"),
        F.count(F.when(F.col("rainy_rows") > 0, 1)).alias("rainy_dates"),
    )


def readings_dedup(readings: DataFrame) -> DataFrame:
    """One current row per (station_id bytes, date): the latest ``loaded_at`` revision."""
    keyed = readings.where(F.col("station_id").isNotNull() & F.col("date").isNotNull())
    return latest_per_key(keyed, ["station_id", "date"], ["loaded_at"])


def quarantine_rules() -> list:
    """Validation rules in the order they are tested: (reason, test)."""
    text = station_text("station_id")
    return [
        ("missing_key", F.col("station_id").isNull() | F.col("date").isNull()),
        ("padded_station_id", text != F.regexp_replace(text, r"^\s+|\s+$", "")),
        ("min_above_max", F.col("tempMin") > F.col("tempMax")),
        ("negative_precipitation", F.col("precipitation") < 0),
        ("sun_out_of_range", (F.col("percentDailySun") < 0) | (F.col("percentDailySun") > 100)),
    ]


def quarantine_reason(readings: DataFrame) -> DataFrame:
    """Every row unchanged plus ``reason``: the first rule it breaks, NULL when clean.

    NULL measures are not faults: a rule whose test is NULL does not hold.
    """
    reason = F.lit(None).cast("string")
    for name, test in reversed(quarantine_rules()):
        reason = F.when(F.coalesce(test, F.lit(False)), F.lit(name)).otherwise(reason)
    return readings.withColumn("reason", reason)


def write_quarantine(readings: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write clean rows and quarantined rows (with reason) to two new tables.

    The checked rows are written once to a staging table and split from there, so
    the source is validated in one pass; bad rows never fail the job. The target
    locations must not exist yet. Returns all rows with their reason.
    """
    checked = quarantine_reason(readings)
    staged_path = quarantine_path.rstrip("/") + "_checked"
    checked.write.parquet(staged_path)
    spark = readings.sparkSession
    staged = spark.read.schema(checked.schema).parquet(staged_path)
    staged.where(F.col("reason").isNull()).drop("reason").write.parquet(clean_path)
    staged.where(F.col("reason").isNotNull()).write.parquet(quarantine_path)
    return staged


def monthly_station_climate(readings: DataFrame) -> DataFrame:
    r = keyed_readings(readings)
    return r.groupBy(
        F.col("station").alias("station_id"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("tempAvg").alias("avg_temp"),
        F.min("tempMin").alias("min_temp"),
        F.max("tempMax").alias("max_temp"),
        F.sum(F.col("precipitation").cast("long")).alias("total_precip"),
        F.count(F.when(F.col("precipitation") > 0, 1)).alias("rainy_rows"),
    )


def station_extremes(readings: DataFrame) -> DataFrame:
    """Coldest tempMin and hottest tempMax per station, each with its earliest date.

    ``min``/``max`` over (value, date) structs pick value and date in one aggregate.
    """
    r = keyed_readings(readings)
    neg_day = -day_number("date")
    coldest = F.min(F.when(F.col("tempMin").isNotNull(), F.struct(F.col("tempMin").alias("v"), F.col("date").alias("d"))))
    hottest = F.max(F.when(F.col("tempMax").isNotNull(), F.struct(F.col("tempMax").alias("v"), neg_day.alias("d"))))
    agg = r.groupBy(F.col("station").alias("station_id")).agg(coldest.alias("c"), hottest.alias("h"))
    return agg.select(
        "station_id",
        F.col("c.v").alias("min_temp"),
        F.col("c.d").alias("min_date"),
        F.col("h.v").alias("max_temp"),
        F.date_from_unix_date(-F.col("h.d")).alias("max_date"),
    )


def coldest_readings_top10(readings: DataFrame, n: int = 10) -> DataFrame:
    r = readings.where(F.col("tempAvg").isNotNull()).select(
        station_text("station_id").alias("station_id"), "date", "tempAvg"
    )
    order = [F.col("tempAvg").asc(), F.col("station_id").asc_nulls_last(), F.col("date").asc_nulls_last()]
    return ranked_top(r, n, order).select("rank", "station_id", "date", "tempAvg")


def country_daily_precip(readings: DataFrame) -> DataFrame:
    days = station_days(readings, precip=F.max("precipitation"))
    return (
        days.where(F.col("precip").isNotNull())
        .groupBy(F.substring("station", 1, 2).alias("country"), "date")
        .agg(
            F.count(F.lit(1)).alias("stations"),
            F.count(F.when(F.col("precip") > 0, 1)).alias("rainy_stations"),
            F.sum(F.col("precip").cast("long")).alias("total_precip"),
        )
    )


def rolling_precip_7d(readings: DataFrame) -> DataFrame:
    """Seven-day trailing precipitation per station-day (calendar days d-6..d).

    The frame is a range over day numbers, so missing days simply fall out of it.
    """
    days = station_days(readings, precip=F.max("precipitation")).withColumn("_day", day_number("date"))
    w = Window.partitionBy("station").orderBy("_day").rangeBetween(-6, 0)
    return days.select(
        F.col("station").alias("station_id"),
        "date",
        F.sum(F.col("precip").cast("long")).over(w).alias("precip_7d"),
        F.count("precip").over(w).cast("int").alias("days_reported"),
    )


def longest_dry_spell(readings: DataFrame) -> DataFrame:
    """Longest run of consecutive days with station-day precipitation exactly 0."""
    days = station_days(readings, precip=F.max("precipitation"))
    spells = runs(days, "station", "date", F.col("precip") == 0)
    w = Window.partitionBy("station").orderBy(F.desc("days"), F.asc("start_date"))
    return (
        spells.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(F.col("station").alias("station_id"), "start_date", "end_date", "days")
    )


def heat_wave_runs(readings: DataFrame, threshold: int = 300, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days with station-day tempMax >= threshold."""
    days = station_days(readings, tmax=F.max("tempMax"))
    waves = runs(days, "station", "date", F.col("tmax") >= threshold, {"peak_temp": F.max("tmax")})
    return waves.where(F.col("days") >= min_days).select(
        F.col("station").alias("station_id"), "start_date", "end_date", "days", "peak_temp"
    )


def temperature_anomaly(readings: DataFrame) -> DataFrame:
    """Each reading's tempAvg against its station's mean for that calendar month.

    The (station, month) means are a small table joined back through the
    size-checked lookup join (hot stations are split off, not funnelled).
    """
    r = keyed_readings(readings).withColumn("_month", F.month("date"))
    means = r.groupBy("station", "_month").agg(F.avg("tempAvg").alias("climate_mean"))
    key = F.struct("station", "_month")
    dim = means.select(key.alias("_k"), "climate_mean")
    facts = r.where(F.col("tempAvg").isNotNull()).select("station", "date", "tempAvg", key.alias("_k"))
    joined = lookup_join(facts, dim, "_k")
    return joined.select(
        F.col("station").alias("station_id"),
        "date",
        "tempAvg",
        "climate_mean",
        (F.col("tempAvg") - F.col("climate_mean")).alias("anomaly"),
    )


def station_coverage(readings: DataFrame) -> DataFrame:
    days = station_days(readings)
    return days.groupBy(F.col("station").alias("station_id")).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days_reported"),
        F.sum("rows").alias("rows"),
    ).select(
        "station_id",
        "first_date",
        "last_date",
        "days_reported",
        (F.datediff("last_date", "first_date") + 1 - F.col("days_reported")).cast("long").alias("days_missing"),
        "rows",
        (F.col("rows") - F.col("days_reported")).alias("surplus_rows"),
    )


def gap_dates(readings: DataFrame) -> DataFrame:
    """Every calendar date inside a station's period on which it has no row.

    The period of each station expands to at most the span's number of days; an
    anti join against the station-days (both keyed by station and date) keeps the gaps.
    """
    days = station_days(readings).select("station", "date")
    periods = days.groupBy("station").agg(F.min("date").alias("a"), F.max("date").alias("b"))
    calendar = periods.select("station", F.explode(F.sequence("a", "b")).alias("date"))
    return calendar.join(days, on=["station", "date"], how="left_anti").select(
        F.col("station").alias("station_id"), "date"
    )


def readings_column_nulls(readings: DataFrame) -> DataFrame:
    return column_null_profile(readings)


def yearly_station_summary(readings: DataFrame) -> DataFrame:
    r = keyed_readings(readings)
    years = r.groupBy("station", F.year("date").alias("year")).agg(
        F.avg("tempAvg").alias("avg_temp"),
        F.sum(F.col("precipitation").cast("long")).alias("total_precip"),
    )
    w = Window.partitionBy("station").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_avg = F.lag("avg_temp").over(w)
    out = years.select(
        "station",
        "year",
        "avg_temp",
        "total_precip",
        F.when(prev_year == F.col("year") - 1, prev_avg).alias("prev_avg_temp"),
    )
    return out.select(
        F.col("station").alias("station_id"),
        F.col("year").cast("int").alias("year"),
        "avg_temp",
        "total_precip",
        "prev_avg_temp",
        (F.col("avg_temp") - F.col("prev_avg_temp")).alias("temp_change"),
    )


def frost_days_per_year(readings: DataFrame) -> DataFrame:
    days = station_days(
        readings,
        frost=F.max(F.when(F.col("tempMin") < 0, 1).otherwise(0)),
        ice=F.max(F.when(F.col("tempMax") < 0, 1).otherwise(0)),
    )
    return days.groupBy(F.col("station").alias("station_id"), F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("frost").cast("long").alias("frost_days"),
        F.sum("ice").cast("long").alias("ice_days"),
    )


def snow_season_bounds(readings: DataFrame) -> DataFrame:
    """First and last snow day per station and winter season (1 July to 30 June)."""
    r = keyed_readings(readings).where(F.col("snowfall") > 0)
    days = r.select("station", "date").distinct()
    season = F.year("date") - F.when(F.month("date") < 7, 1).otherwise(0)
    return days.groupBy(F.col("station").alias("station_id"), season.cast("int").alias("season")).agg(
        F.min("date").alias("first_snow"),
        F.max("date").alias("last_snow"),
        F.count(F.lit(1)).alias("snow_days"),
    )


def temp_by_elevation_band(readings: DataFrame, band_m: int = 500) -> DataFrame:
    r = readings.where(F.col("elevation").isNotNull()).select(
        (F.floor(F.col("elevation") / band_m) * band_m).cast("int").alias("band_m"),
        station_text("station_id").alias("station"),
        "tempAvg",
    )
    per_station = r.groupBy("band_m", "station").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("tempAvg").cast("long")).alias("t_sum"),
        F.count("tempAvg").alias("t_n"),
    )
    return per_station.groupBy("band_m").agg(
        F.count("station").alias("stations"),
        F.sum("rows").alias("rows"),
        (F.sum("t_sum") / F.sum("t_n")).alias("avg_temp"),
    )


def conflicting_revisions(readings: DataFrame) -> DataFrame:
    """Station-days holding at least two distinct (tempAvg, tempMax, tempMin, precipitation)."""
    values = F.struct("tempAvg", "tempMax", "tempMin", "precipitation")
    per_value = keyed_readings(readings).groupBy("station", "date", values.alias("v")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return (
        per_value.groupBy(F.col("station").alias("station_id"), "date")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("rows").alias("rows"),
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("versions") >= 2)
    )


def cold_counts_by_country_decade(readings: DataFrame, limit: int = EXTREME_COLD_LIMIT) -> DataFrame:
    cold = keyed_readings(readings).where(F.col("tempAvg") <= limit)
    decade = (F.floor(F.year("date") / 10) * 10).cast("int")
    per_station = cold.groupBy(
        F.substring("station", 1, 2).alias("country"), decade.alias("decade"), "station"
    ).agg(F.count(F.lit(1)).alias("cold_rows"), F.min("tempAvg").alias("coldest"))
    return per_station.groupBy("country", "decade").agg(
        F.sum("cold_rows").alias("cold_rows"),
        F.count(F.lit(1)).alias("stations"),
        F.min("coldest").alias("coldest"),
    )


def approx_temp_percentiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """10th, 50th and 90th percentile tempAvg per country and year.

    ``percentile_approx`` merges mergeable quantile summaries computed in every task;
    with ``accuracy`` 10,000 the rank error is at most 1/10,000 of the group's count,
    and every returned value is one of the group's values.
    """
    r = keyed_readings(readings).where(F.col("tempAvg").isNotNull())
    q = F.percentile_approx("tempAvg", [0.1, 0.5, 0.9], accuracy)
    out = r.groupBy(F.substring("station", 1, 2).alias("country"), F.year("date").alias("year")).agg(q.alias("q"))
    return out.select(
        "country",
        F.col("year").cast("int").alias("year"),
        F.col("q")[0].cast("int").alias("p10"),
        F.col("q")[1].cast("int").alias("p50"),
        F.col("q")[2].cast("int").alias("p90"),
    )


def station_temperature_trend(readings: DataFrame) -> DataFrame:
    """Long-term temperature trend per station, robust to seasons, gaps and outliers.

    The seasonal Sen slope: the median of the yearly changes between all monthly means of
    one station and calendar month in different years, per decade. The number of such
    pairs is bounded by the years of the record, so each month's means meet in one row.
    """
    of_month = keyed_readings(readings).where(F.col("tempAvg").isNotNull()).groupBy(
        "station", F.month("date").alias("month"), F.year("date").alias("year")
    ).agg(F.avg("tempAvg").alias("mean"))
    means = of_month.groupBy("station", "month").agg(F.collect_list(F.struct("year", "mean")).alias("means"))

    def slopes(a):
        later = F.filter("means", lambda b: b["year"] > a["year"])
        return F.transform(later, lambda b: (b["mean"] - a["mean"]) / (b["year"] - a["year"]))

    changes = means.select("station", F.size("means").alias("months"), F.flatten(F.transform("means", slopes)).alias("slopes"))
    counts = changes.groupBy("station").agg(F.sum("months").alias("months"), F.sum(F.size("slopes")).alias("slopes"))
    medians = changes.select("station", F.explode("slopes").alias("slope")).groupBy("station").agg(F.percentile("slope", 0.5).alias("slope"))
    return counts.join(medians, on="station", how="left").select(
        F.col("station").alias("station_id"), "months", "slopes", (F.col("slope") * 10).alias("trend_per_decade")
    )


def readings_sample(readings: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Bernoulli sample of a table read from Parquet: each row (each copy separately) is
    kept with probability ``fraction``.

    A row's place in its file decides, with the seed, so the same files give the same
    rows however Spark splits them. Files of one name in different partition folders
    count as different files.
    """
    file = F.regexp_extract("_metadata.file_path", "([^/]+=[^/]*/)*[^/]+$", 0)
    place = F.xxhash64(file, "_metadata.row_index", F.lit(seed))
    return readings.where(F.pmod(place, F.lit(1 << 40)) < int(fraction * (1 << 40)))


# -- run on a folder of tables ------------------------------------------------------------
def _readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "readings")


def run_dataset_profile(spark: SparkSession, base: str) -> DataFrame:
    return profile(_readings(spark, base))


def run_schema_listing(spark: SparkSession, base: str) -> DataFrame:
    return schema_listing(_readings(spark, base))


def run_sample_row(spark: SparkSession, base: str) -> DataFrame:
    return sample_row(_readings(spark, base))


def run_station_readings(spark: SparkSession, base: str) -> DataFrame:
    return station_readings(_readings(spark, base), RAIN_STATION, RAIN_DATES)


def run_rain_days(spark: SparkSession, base: str) -> DataFrame:
    return rain_days(_readings(spark, base), RAIN_STATION, RAIN_DATES)


def run_extreme_cold(spark: SparkSession, base: str) -> DataFrame:
    return extreme_cold(_readings(spark, base))


def run_land_dataset(spark: SparkSession, base: str) -> DataFrame:
    return land_dataset(_readings(spark, base), fresh_location(spark, "landed-readings"))


def run_rain_days_by_station(spark: SparkSession, base: str) -> DataFrame:
    return rain_days_by_station(_readings(spark, base))


def run_readings_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Write the current readings as a table and return it read back."""
    current = readings_dedup(_readings(spark, base))
    target = fresh_location(spark, "readings-current")
    current.write.parquet(target)
    return spark.read.schema(current.schema).parquet(target)


def run_readings_quarantine(spark: SparkSession, base: str) -> DataFrame:
    root = fresh_location(spark, "readings-validation")
    return write_quarantine(_readings(spark, base), f"{root}/clean", f"{root}/quarantine")


def run_monthly_station_climate(spark: SparkSession, base: str) -> DataFrame:
    return monthly_station_climate(_readings(spark, base))


def run_station_extremes(spark: SparkSession, base: str) -> DataFrame:
    return station_extremes(_readings(spark, base))


def run_coldest_readings_top10(spark: SparkSession, base: str) -> DataFrame:
    return coldest_readings_top10(_readings(spark, base))


def run_country_daily_precip(spark: SparkSession, base: str) -> DataFrame:
    return country_daily_precip(_readings(spark, base))


def run_rolling_precip_7d(spark: SparkSession, base: str) -> DataFrame:
    return rolling_precip_7d(_readings(spark, base))


def run_longest_dry_spell(spark: SparkSession, base: str) -> DataFrame:
    return longest_dry_spell(_readings(spark, base))


def run_heat_wave_runs(spark: SparkSession, base: str) -> DataFrame:
    return heat_wave_runs(_readings(spark, base))


def run_temperature_anomaly(spark: SparkSession, base: str) -> DataFrame:
    return temperature_anomaly(_readings(spark, base))


def run_station_coverage(spark: SparkSession, base: str) -> DataFrame:
    return station_coverage(_readings(spark, base))


def run_gap_dates(spark: SparkSession, base: str) -> DataFrame:
    return gap_dates(_readings(spark, base))


def run_column_null_profile(spark: SparkSession, base: str) -> DataFrame:
    return readings_column_nulls(_readings(spark, base))


def run_yearly_station_summary(spark: SparkSession, base: str) -> DataFrame:
    return yearly_station_summary(_readings(spark, base))


def run_frost_days_per_year(spark: SparkSession, base: str) -> DataFrame:
    return frost_days_per_year(_readings(spark, base))


def run_snow_season_bounds(spark: SparkSession, base: str) -> DataFrame:
    return snow_season_bounds(_readings(spark, base))


def run_temp_by_elevation_band(spark: SparkSession, base: str) -> DataFrame:
    return temp_by_elevation_band(_readings(spark, base))


def run_conflicting_revisions(spark: SparkSession, base: str) -> DataFrame:
    return conflicting_revisions(_readings(spark, base))


def run_cold_counts_by_country_decade(spark: SparkSession, base: str) -> DataFrame:
    return cold_counts_by_country_decade(_readings(spark, base))


def run_approx_temp_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return approx_temp_percentiles(_readings(spark, base))


def run_readings_sample(spark: SparkSession, base: str) -> DataFrame:
    return readings_sample(_readings(spark, base))


def run_readings_incremental_append(spark: SparkSession, base: str) -> DataFrame:
    """Append readings in runs cut at the start of 2000, 2010 and 2020 and then
    without a bound, rerunning the 2010 cut-off once as after a stop."""
    readings = _readings(spark, base)
    table = IncrementalTable(spark, fresh_location(spark, "readings-incremental"), "loaded_at")
    utc = dt.timezone.utc
    cuts = [dt.datetime(2000, 1, 1, tzinfo=utc), dt.datetime(2010, 1, 1, tzinfo=utc),
            dt.datetime(2010, 1, 1, tzinfo=utc), dt.datetime(2020, 1, 1, tzinfo=utc), None]
    for cut in cuts:
        table.append_since_mark(readings, cut)
    return table.read(readings.schema)


def run_station_temperature_trend(spark: SparkSession, base: str) -> DataFrame:
    return station_temperature_trend(_readings(spark, base))
