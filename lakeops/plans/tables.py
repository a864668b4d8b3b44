"""Versioned-table jobs: the extreme-cold correction job and the table operations
it is built from (create or replace, update, history, current snapshot, time
travel, rollback), plus the corrections merge and version comparison."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.functions.expressions import parse_dates, station_text
from lakeops.operators.versioned import VersionedTable
from lakeops.plans.corrections import (
    merge_corrections,
    outcome_by_requester,
    rejected_requests,
    version_diff,
)
from lakeops.plans.weather import (
    COLD_FIX_DATE,
    COLD_FIX_DELTA,
    COLD_FIX_STATION,
    EXTREME_COLD_LIMIT,
    extreme_cold,
    readings_dedup,
)
from lakeops.session import fresh_location
from lakeops.sources.parquet import read_table


LOAD_TEST_USER = 10_000_000
KEPT_VERSIONS = 3


def station_day_update(station: str, date: str | dt.date, delta: int, column: str = "tempAvg"):
    """The correction as SQL text: ``column = column + delta`` on one station-day.

    The station is compared as text after a cast, as users write it in SQL.
    """
    day = parse_dates([date])[0].isoformat()
    quoted = station.replace("'", "''")
    where = f"CAST(station_id AS STRING) = '{quoted}' AND date = DATE '{day}'"
    return {column: f"{column} + {int(delta)}"}, where


def as_text_rows(df: DataFrame) -> DataFrame:
    return df.select(station_text("station_id").alias("station_id"), "date", "tempAvg")


def correct_extreme_cold(
    readings: DataFrame,
    table: VersionedTable,
    station: str = COLD_FIX_STATION,
    date: str = COLD_FIX_DATE,
    delta: int = COLD_FIX_DELTA,
    limit: int = EXTREME_COLD_LIMIT,
) -> tuple[DataFrame, DataFrame]:
    """The correction job: save the cold rows as a version, pin that version's id from
    the history, apply the update as a new version, and read both versions back.

    Returns (current, original).
    """
    table.create_or_replace(extreme_cold(readings, limit))
    first_version = table.current_snapshot_id()
    assignments, where = station_day_update(station, date, delta)
    table.update(assignments, where)
    return table.read(), table.read(snapshot_id=first_version)


def both_versions(current: DataFrame, original: DataFrame) -> DataFrame:
    return as_text_rows(original).select(F.lit(1).alias("version"), "*").unionByName(
        as_text_rows(current).select(F.lit(2).alias("version"), "*")
    )


def erase_users(users: DataFrame, events: VersionedTable, profiles: VersionedTable, updates: VersionedTable) -> dict[str, int]:
    """Remove all rows of ``users`` (user_id) from the event table, the profile store and the
    feed of profile updates, in every readable version. Returns the rows removed per table.

    Store keys match with or without leading zeros in the id, as older writers padded it.
    """
    pattern = r"^user:(-?)0*([0-9]+)\z"
    key_id = F.concat(F.regexp_extract("key", pattern, 1), F.regexp_extract("key", pattern, 2))
    ids = users.select(F.col("user_id").cast("string"))
    return {
        "events": events.erase(users.select("user_id"), F.col("user_id")),
        "profiles": profiles.erase(ids, key_id),
        "profile_updates": updates.erase(ids, key_id),
    }


def version_sizes(table: VersionedTable) -> DataFrame:
    """One row per version ever committed: whether it can still be read, and its row count."""
    versions = table.history().select(F.col("snapshot_id").cast("int").alias("version"))
    sizes = [table.read(i).agg(F.lit(i).cast("int").alias("version"), F.count(F.lit(1)).alias("rows")) for i in table.readable_snapshot_ids()]
    joined = versions.join(reduce(DataFrame.unionByName, sizes), on="version", how="left")
    return joined.select("version", F.col("rows").isNotNull().alias("readable"), "rows")


# -- run on a folder of tables ------------------------------------------------------------
def _readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "readings")


def _cold_table(spark: SparkSession, base: str) -> tuple[VersionedTable, int]:
    """Version 1: the extreme-cold rows; version 2: the station-day update."""
    table = VersionedTable(spark, fresh_location(spark, "extreme-cold"))
    table.create_or_replace(extreme_cold(_readings(spark, base)))
    first = table.current_snapshot_id()
    table.update(*station_day_update(COLD_FIX_STATION, COLD_FIX_DATE, COLD_FIX_DELTA))
    return table, first


def run_cold_correction(spark: SparkSession, base: str) -> DataFrame:
    table = VersionedTable(spark, fresh_location(spark, "extreme-cold"))
    current, original = correct_extreme_cold(_readings(spark, base), table)
    return both_versions(current, original)


def run_table_create_or_replace(spark: SparkSession, base: str) -> DataFrame:
    """Create the table from its readings without rain, then replace it with all dated ones."""
    table = VersionedTable(spark, fresh_location(spark, "readings-range"))
    readings = _readings(spark, base)
    table.create_or_replace(readings.where(F.col("date").isNotNull() & (F.col("precipitation") == 0)))
    table.create_or_replace(readings.where(F.col("date").isNotNull()))
    return table.read()


def run_table_update(spark: SparkSession, base: str) -> DataFrame:
    table = VersionedTable(spark, fresh_location(spark, "readings-updated"))
    table.create_or_replace(_readings(spark, base))
    table.update(*station_day_update(COLD_FIX_STATION, COLD_FIX_DATE, COLD_FIX_DELTA))
    return table.read()


def run_table_history(spark: SparkSession, base: str) -> DataFrame:
    table, first = _cold_table(spark, base)
    table.rollback(first)
    return table.history().select("snapshot_id", "parent_id", "operation", "made_current_at")


def run_current_snapshot(spark: SparkSession, base: str) -> DataFrame:
    table, _ = _cold_table(spark, base)
    current = table.current_snapshot_id()
    return spark.createDataFrame([(current,)], "snapshot_id bigint")


def run_table_time_travel(spark: SparkSession, base: str) -> DataFrame:
    table, first = _cold_table(spark, base)
    return as_text_rows(table.read(snapshot_id=first))


def run_table_rollback(spark: SparkSession, base: str) -> DataFrame:
    table, first = _cold_table(spark, base)
    table.rollback(first)
    return as_text_rows(table.read())


def _corrected(spark: SparkSession, base: str) -> tuple[VersionedTable, int, str]:
    root = fresh_location(spark, "readings-corrected")
    table = VersionedTable(spark, f"{root}/table")
    first = table.create_or_replace(_readings(spark, base))
    merge_corrections(table, read_table(spark, base, "corrections"), f"{root}/rejected")
    return table, first, root


def run_apply_corrections(spark: SparkSession, base: str) -> DataFrame:
    table, _, _ = _corrected(spark, base)
    return table.read()


def run_corrections_rejected(spark: SparkSession, base: str) -> DataFrame:
    return rejected_requests(_readings(spark, base), read_table(spark, base, "corrections"))


def run_correction_outcome_by_requester(spark: SparkSession, base: str) -> DataFrame:
    return outcome_by_requester(_readings(spark, base), read_table(spark, base, "corrections"))


def diff_versions(table: VersionedTable, a: int, b: int | None = None) -> DataFrame:
    """Rows changed between versions ``a`` and ``b`` (default: current), reading only
    the files that differ between them."""
    b = table.current_snapshot_id() if b is None else b
    rows_a, rows_b = table.read_differing(a, b)
    return version_diff(rows_a, rows_b)


def run_version_diff(spark: SparkSession, base: str) -> DataFrame:
    table, first, _ = _corrected(spark, base)
    return diff_versions(table, first)


def current_corrected_readings(table: VersionedTable, readings: DataFrame, corrections: DataFrame, rejected_path: str) -> DataFrame:
    """The cleaned readings table: the latest revision of every station-day as one
    version, then the correction requests merged into it as the next."""
    table.create_or_replace(readings_dedup(readings))
    merge_corrections(table, corrections, rejected_path)
    return table.read()


def run_readings_current_corrected(spark: SparkSession, base: str) -> DataFrame:
    root = fresh_location(spark, "readings-current-corrected")
    return current_corrected_readings(
        VersionedTable(spark, f"{root}/table"), _readings(spark, base),
        read_table(spark, base, "corrections"), f"{root}/rejected",
    )


def run_user_erasure(spark: SparkSession, base: str) -> DataFrame:
    """Erase the load-test account from the three tables that know users."""
    root = fresh_location(spark, "user-erasure")
    names = ("app_events", "profiles", "profile_updates")
    held = [VersionedTable(spark, f"{root}/{name}") for name in names]
    for table, name in zip(held, names):
        table.create_or_replace(read_table(spark, base, name))
    erase_users(spark.createDataFrame([(LOAD_TEST_USER,)], "user_id long"), *held)
    return held[0].read()


def run_table_maintenance(spark: SparkSession, base: str) -> DataFrame:
    """Build the readings table in six commits by date, then merge its files and keep the
    newest versions only."""
    table = VersionedTable(spark, fresh_location(spark, "readings-maintained"))
    readings = _readings(spark, base)
    starts = [dt.date(year, 1, 1) for year in (2000, 2005, 2010, 2015, 2020)]
    table.create_or_replace(readings.where(F.col("date").isNull() | (F.col("date") < starts[0])))
    for start, end in zip(starts, [*starts[1:], None]):
        table.append(readings.where((F.col("date") >= start) & (F.lit(end is None) | (F.col("date") < F.lit(end)))))
    table.compact(KEPT_VERSIONS)
    return version_sizes(table)
