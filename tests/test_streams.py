"""Streams that stop, restart and meet late rows."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lakeops.sources.schemas import APP_EVENTS_SCHEMA
from lakeops.streaming import event_streams, weather_streams
from lakeops.streaming.sinks import read_committed, run_to_end

START = dt.datetime(2024, 3, 1)


def _arrive(spark, raw, *events):
    """Write (event_id, user_id, minute, amount) as one arriving file."""
    rows = [(i, user, amount, "EUR", "purchase", START + dt.timedelta(minutes=m), START, None) for i, user, m, amount in events]
    spark.createDataFrame(rows, APP_EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(raw)


def _sessions(spark, sink):
    found = event_streams.read_sessions(spark, sink).collect()
    minute = dt.timedelta(minutes=1)
    return sorted((r.user_id, (r.session_start - START) // minute, (r.session_end - START) // minute, r.events, r.amount_sum) for r in found)


def test_late_event_joins_two_sessions_after_a_restart(spark, tmp_path):
    raw, sink, checkpoint = (str(tmp_path / name) for name in ("raw", "sink", "checkpoint"))

    def run():
        event_streams.sessionize_events(spark, raw, sink, checkpoint).awaitTermination()

    _arrive(spark, raw, (1, 7, 0, 1.0), (2, 7, 60, 2.0), (3, 8, 0, None), (4, None, 5, 9.0))
    run()
    assert _sessions(spark, sink) == [(7, 0, 0, 1, 1.0), (7, 60, 60, 1, 2.0), (8, 0, 0, 1, None)]
    _arrive(spark, raw, (5, 7, 30, 4.0))
    run()
    assert _sessions(spark, sink) == [(7, 0, 60, 3, 7.0), (8, 0, 0, 1, None)]


def test_sessions_close_beyond_the_allowance(spark, tmp_path):
    raw, sink, checkpoint = (str(tmp_path / name) for name in ("raw", "sink", "checkpoint"))
    day = 24 * 60
    for event in [(1, 7, 0, 1.0), (2, 8, 15 * day, 1.0), (3, 7, 10, 1.0), (4, 7, 2 * day, 1.0)]:
        _arrive(spark, raw, event)
        event_streams.sessionize_events(spark, raw, sink, checkpoint).awaitTermination()
    assert _sessions(spark, sink) == [(7, 0, 0, 1, 1.0), (7, 2 * day, 2 * day, 1, 1.0), (8, 15 * day, 15 * day, 1, 1.0)]
    kept = read_committed(spark, sink, event_streams.SESSION_SCHEMA, F.col("batch_id") == 3)
    assert kept.count() == 2


def test_validation_stopped_between_its_two_writes(spark, odd, tmp_path, monkeypatch):
    raw, clean, faulty, checkpoint = (str(tmp_path / name) for name in ("raw", "clean", "faulty", "checkpoint"))
    readings = spark.read.parquet(f"{odd}/readings.parquet")
    readings.write.parquet(raw)
    whole = weather_streams.committed_writer

    def stopping(path, transform):
        def stop(batch, batch_id):
            raise RuntimeError("stopped")

        return stop if path == faulty else whole(path, transform)

    monkeypatch.setattr(weather_streams, "committed_writer", stopping)
    with pytest.raises(StreamingQueryException):
        weather_streams.validate_readings(spark, raw, clean, faulty, checkpoint).awaitTermination()
    monkeypatch.setattr(weather_streams, "committed_writer", whole)
    weather_streams.validate_readings(spark, raw, clean, faulty, checkpoint).awaitTermination()
    want = weather_streams.quarantine_reason(readings)
    got = weather_streams.read_validated(spark, clean, faulty)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_abandoned_carts_are_reported_once_they_are_certain(spark, tmp_path):
    # made-up arrivals (event, user, type, hours after the start), a restart after each slice
    slices = [
        [(1, 7, "add_to_cart", 0), (2, 7, "add_to_cart", 30), (3, 8, "add_to_cart", 0), (4, None, "add_to_cart", 0)],
        [(5, 7, "purchase", 54), (1, 7, "add_to_cart", 0), (6, 8, "view", 300)],
        [(7, 8, "purchase", 24), (8, 9, "view", 15 * 24), (9, 9, "add_to_cart", 40)],
        [(10, 9, "view", 15 * 24 + 1), (1, 7, "add_to_cart", 0)],
        [(1, 7, "add_to_cart", 0), (11, 9, "view", 40 * 24), (12, 9, "add_to_cart", 39 * 24)],
    ]
    raw, sink, checkpoint = (str(tmp_path / n) for n in ("raw", "sink", "checkpoint"))
    reported = []
    for rows in slices:
        full = [(e, u, None, None, kind, START + dt.timedelta(hours=h), START, None) for e, u, kind, h in rows]
        spark.createDataFrame(full, APP_EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(raw)
        run_to_end(event_streams.report_abandoned_carts(spark, raw, sink, checkpoint))
        reported.append(sorted(r["event_id"] for r in event_streams.read_abandoned_carts(spark, sink).collect()))
    assert reported == [[], [], [], [1], [1, 9]]
