"""Streaming jobs over arriving weather files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lakeops.functions.expressions import station_text
from lakeops.plans.weather import quarantine_reason
from lakeops.sources.schemas import READINGS_SCHEMA
from lakeops.streaming.sinks import (
    arrivals,
    changelog_writer,
    committed_writer,
    latest_state,
    read_committed,
    read_sink,
    start,
)

RAIN_COUNT_SCHEMA = StructType(
    [StructField("station_id", StringType()), StructField("rainy_rows", LongType())]
)


def land_readings(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Copy arriving weather files into the lake table, exactly once per row.

    The schema is declared, not inferred. The file sink records each committed batch
    in its log, and readers of ``lake_dir`` only see committed files, so a restart
    neither loses nor duplicates rows.
    """
    stream = arrivals(spark, raw_dir, READINGS_SCHEMA, max_files_per_trigger)
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", lake_dir)
        .outputMode("append")
    )
    return start(writer, trigger)


def running_rain_counts(
    spark: SparkSession,
    raw_dir: str,
    changelog_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running count of rainy readings per station text, kept in checkpointed state.

    Each micro-batch emits the stations whose counts changed (update mode) to a
    changelog; :func:`current_rain_counts` reads the current counts.
    """
    stream = arrivals(spark, raw_dir, READINGS_SCHEMA, max_files_per_trigger)
    counts = (
        stream.where(F.col("station_id").isNotNull() & (F.col("precipitation") > 0))
        .groupBy(station_text("station_id").alias("station_id"))
        .agg(F.count(F.lit(1)).alias("rainy_rows"))
    )
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(changelog_writer(changelog_dir))
    )
    return start(writer, trigger)


def current_rain_counts(spark: SparkSession, changelog_dir: str) -> DataFrame:
    return latest_state(spark, changelog_dir, RAIN_COUNT_SCHEMA, ["station_id"])


def read_lake(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The landed lake table: every committed row."""
    return read_sink(spark, lake_dir, READINGS_SCHEMA)


def validate_readings(
    spark: SparkSession,
    raw_dir: str,
    clean_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Send arriving readings to a clean table, or with the rule they break to quarantine.

    Each micro-batch is committed to both tables. After a stop between the two writes
    the batch runs again, and readers take one attempt of it from each table
    (:func:`read_validated`), so every reading is in one of them exactly once.
    """
    to_clean = committed_writer(clean_dir, lambda rows: rows.where("reason IS NULL").drop("reason"))
    to_quarantine = committed_writer(quarantine_dir, lambda rows: rows.where("reason IS NOT NULL"))

    def split(batch: DataFrame, batch_id: int) -> None:
        checked = quarantine_reason(batch)
        to_clean(checked, batch_id)
        to_quarantine(checked, batch_id)

    stream = arrivals(spark, raw_dir, READINGS_SCHEMA, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(split)
    return start(writer, trigger)


def read_validated(spark: SparkSession, clean_dir: str, quarantine_dir: str) -> DataFrame:
    """The rows of both tables; ``reason`` is NULL for clean ones."""
    faulty = StructType([*READINGS_SCHEMA.fields, StructField("reason", StringType())])
    clean = read_committed(spark, clean_dir, READINGS_SCHEMA)
    return clean.withColumn("reason", F.lit(None).cast("string")).unionByName(read_committed(spark, quarantine_dir, faulty))
