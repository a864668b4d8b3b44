"""Streaming jobs over arriving app events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lakeops.operators.dedup import earliest_per_key
from lakeops.sources.schemas import APP_EVENTS_SCHEMA
from lakeops.operators.attributes import enrich_by_user
from lakeops.functions.expressions import MICROS_PER_HOUR
from lakeops.plans.events import SESSION_GAP_MINUTES, join_sessions, unanswered_carts, user_sessions
from lakeops.streaming.sinks import (
    arrivals,
    changelog_writer,
    committed_writer,
    last_batch,
    latest_state,
    read_committed,
    start,
)

ENRICH_FIELDS = ("country", "segment")
REDELIVERY_WINDOW = dt.timedelta(days=3)
LATENESS = "14 days"
SESSION_LATENESS = dt.timedelta(days=14)

WINDOW_REVENUE_SCHEMA = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("currency", StringType()),
        StructField("events", LongType()),
        StructField("amount_sum", DoubleType()),
    ]
)


def dedup_events(
    spark: SparkSession,
    raw_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    redelivery: dt.timedelta = REDELIVERY_WINDOW,
) -> StreamingQuery:
    """Pass each event id on once: its earliest-arriving copy.

    Each micro-batch keeps the earliest copy per id (combined map-side), drops ids
    already passed on by earlier batches, and writes the rest. The sink itself is the
    job's memory: a batch looks up the ids that arrived within ``redelivery`` of its own
    earliest arrival, since later copies arrive within that window. The sink is in
    arrival order, so the scan skips older row groups by their statistics. Writes are
    committed attempts (:func:`read_deduped`); a replay after a restart computes the
    same rows, because it only looks at earlier batches.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        earliest = batch.agg(F.min(F.unix_micros("ingested_at"))).first()[0]
        if earliest is None:
            return
        since = F.timestamp_micros(F.lit(earliest - redelivery // dt.timedelta(microseconds=1)))
        recent = (F.col("batch_id") < batch_id) & (F.col("ingested_at") >= since)
        seen = read_committed(session, sink_dir, APP_EVENTS_SCHEMA, recent).select("event_id")

        def fresh(rows: DataFrame) -> DataFrame:
            return earliest_per_key(rows, ["event_id"], ["ingested_at"]).join(seen, on="event_id", how="left_anti")

        committed_writer(sink_dir, fresh)(batch, batch_id)

    stream = arrivals(spark, raw_dir, APP_EVENTS_SCHEMA, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(step)
    return start(writer, trigger)


def read_deduped(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Everything the dedup stream has passed on: one committed attempt per batch."""
    return read_committed(spark, sink_dir, APP_EVENTS_SCHEMA)


def enrich_events(
    spark: SparkSession,
    raw_dir: str,
    profiles: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Enrich every arriving event with country and segment into an append-only sink.

    Each micro-batch goes through the same lookup join as the batch job: the store
    is broadcast when a count proves it small, and otherwise hot users of the batch
    are split off, so one heavy account never lands in a single task. Batches are
    written as committed attempts (see :func:`read_enriched`): a batch replayed
    after a restart is read once, so no event is dropped or written twice.
    """
    store = profiles.select("key", "attrs")

    def enrich(batch: DataFrame) -> DataFrame:
        facts = batch.select("event_id", "user_id", "amount")
        return enrich_by_user(facts, store, ENRICH_FIELDS)

    stream = arrivals(spark, raw_dir, APP_EVENTS_SCHEMA, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        committed_writer(sink_dir, enrich)
    )
    return start(writer, trigger)


def hourly_revenue(
    spark: SparkSession,
    raw_dir: str,
    changelog_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    lateness: str = LATENESS,
) -> StreamingQuery:
    """Hourly event counts and amounts per currency with a lateness allowance.

    The watermark trails the largest event time seen by ``lateness``; rows older than
    it are dropped and windows behind it are finalised and evicted from state.
    Updated windows go to a changelog each micro-batch (see :func:`current_hourly_revenue`).
    """
    stream = arrivals(spark, raw_dir, APP_EVENTS_SCHEMA, max_files_per_trigger)
    agg = (
        stream.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"), "currency")
        .agg(F.count(F.lit(1)).alias("events"), F.sum("amount").alias("amount_sum"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "currency",
            "events",
            "amount_sum",
        )
    )
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(changelog_writer(changelog_dir))
    )
    return start(writer, trigger)


ENRICHED_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("user_id", LongType()),
        StructField("amount", DoubleType()),
        StructField("country", StringType()),
        StructField("segment", StringType()),
    ]
)


def read_enriched(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Every enriched event the stream has committed, each batch once."""
    return read_committed(spark, sink_dir, ENRICHED_SCHEMA)


def current_hourly_revenue(spark: SparkSession, changelog_dir: str) -> DataFrame:
    return latest_state(spark, changelog_dir, WINDOW_REVENUE_SCHEMA, ["window_start", "currency"])


SESSION_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("session_start", TimestampType()),
        StructField("session_end", TimestampType()),
        StructField("events", LongType()),
        StructField("amount_sum", DoubleType()),
        StructField("open", BooleanType()),
    ]
)


def sessionize_events(
    spark: SparkSession,
    raw_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    lateness: dt.timedelta = SESSION_LATENESS,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> StreamingQuery:
    """Sessions per user, ended by more than ``gap_minutes`` of silence.

    Each micro-batch is reduced to sessions of its own, which are joined with the open
    ones of the batch before. A session stays open while an event at most ``lateness``
    older than the newest one could still extend it or join it to another; after that
    it is written a last time and leaves the state. Events without user or time and
    events beyond the allowance are left out. Open sessions travel in the sink's
    committed attempts, so a replayed batch starts from the same state. Spark's own
    session windows cannot report sessions before they close.
    """
    allowance = lateness // dt.timedelta(microseconds=1)
    gap = gap_minutes * 60 * 1_000_000

    def step(batch: DataFrame, batch_id: int) -> None:
        time = F.unix_micros("event_time")
        is_open = F.col("open") & (F.col("batch_id") == batch_id - 1)
        before = read_committed(batch.sparkSession, sink_dir, SESSION_SCHEMA, is_open).drop("open")
        known = before.agg(F.max(F.unix_micros("session_end"))).first()[0]
        events = batch.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        if known is not None:
            events = events.where(time >= known - allowance)
        newest = max(known or 0, events.agg(F.max(time)).first()[0] or 0)
        still_open = F.unix_micros("session_end") >= newest - allowance - gap

        def sessions(rows: DataFrame) -> DataFrame:
            found = before.unionByName(user_sessions(rows, gap_minutes))
            return join_sessions(found, gap_minutes).withColumn("open", still_open)

        committed_writer(sink_dir, sessions)(events, batch_id)

    stream = arrivals(spark, raw_dir, APP_EVENTS_SCHEMA, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(step)
    return start(writer, trigger)


def read_sessions(spark: SparkSession, sink_dir: str) -> DataFrame:
    """All closed sessions, and those still open after the newest batch."""
    current = ~F.col("open") | (F.col("batch_id") == F.lit(last_batch(spark, sink_dir)))
    return read_committed(spark, sink_dir, SESSION_SCHEMA, current).drop("open")


CART_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("user_id", LongType()),
        StructField("event_type", StringType()),
        StructField("event_time", TimestampType()),
        StructField("waiting", BooleanType()),
    ]
)


def report_abandoned_carts(
    spark: SparkSession,
    raw_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    lateness: dt.timedelta = SESSION_LATENESS,
    within_hours: int = 24,
) -> StreamingQuery:
    """Report each cart addition once it is certain that no purchase followed in time.

    That is so when its ``within_hours`` ended more than ``lateness`` before the newest
    event: purchases that arrive later are beyond the allowance. Additions and purchases
    that can still matter travel in the sink's committed attempts, with one row that holds
    the newest event time, so a replayed batch starts from the same state. Spark's own
    outer join of two streams would pair all additions of a busy user with all of their purchases.
    """
    allowance = lateness // dt.timedelta(microseconds=1)
    span = within_hours * MICROS_PER_HOUR
    columns = CART_SCHEMA.fieldNames()[:-1]

    def step(batch: DataFrame, batch_id: int) -> None:
        time = F.unix_micros("event_time")
        kept = F.col("waiting") & (F.col("batch_id") == batch_id - 1)
        before = read_committed(batch.sparkSession, sink_dir, CART_SCHEMA, kept).select(columns)
        known = before.agg(F.max(time)).first()[0]
        times = [t for t in (known, batch.agg(F.max(time)).first()[0]) if t is not None]
        if not times:
            return
        newest = max(times)
        relevant = F.col("event_type").isin("add_to_cart", "purchase") & F.col("user_id").isNotNull()

        def carts(rows: DataFrame) -> DataFrame:
            held = before.unionByName(rows.select(columns)).where(relevant).distinct()
            if known is not None:
                held = held.where(time >= known - allowance - span)
            found = unanswered_carts(held, newest - allowance - 1, within_hours).withColumn("event_type", F.lit("add_to_cart"))
            clock = rows.sparkSession.range(1).select(
                F.lit(None).cast("long").alias("event_id"), F.lit(None).cast("long").alias("user_id"),
                F.lit(None).cast("string").alias("event_type"), F.timestamp_micros(F.lit(newest)).alias("event_time"),
            )
            waiting = held.where(time >= newest - allowance - span).unionByName(clock)
            return found.withColumn("waiting", F.lit(False)).unionByName(waiting.withColumn("waiting", F.lit(True)))

        committed_writer(sink_dir, carts)(batch, batch_id)

    stream = arrivals(spark, raw_dir, APP_EVENTS_SCHEMA, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(step)
    return start(writer, trigger)


def read_abandoned_carts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Every abandoned addition reported so far: event_id, user_id, event_time."""
    return read_committed(spark, sink_dir, CART_SCHEMA, ~F.col("waiting")).select("event_id", "user_id", "event_time")
