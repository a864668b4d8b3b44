"""Keeping the attribute store current from the stream of field writes.

The store is a versioned table of field entries: key, field, value and the order
(source, updated_at, update_id) of the write that set it (source 0 for values
loaded from the initial profiles). It is merged on read: each micro-batch commits
its entries as an append (writing only the batch), and readers keep, per key and
field, the entry with the greatest order. A late write therefore never overrides a
newer one, and appending a replayed batch again changes nothing. Every
``compact_every`` batches the store is rewritten with only the winning entries, so
reads stay proportional to the store, not to its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeops.operators.versioned import VersionedTable
from lakeops.sources.schemas import PROFILE_UPDATES_SCHEMA
from lakeops.streaming.sinks import arrivals, start


def _order(source: int, ts, tie) -> F.Column:
    return F.struct(F.lit(source).alias("source"), ts.alias("updated_at"), tie.alias("update_id"))


def store_entries(profiles: DataFrame) -> DataFrame:
    """Initial entries from stored profiles; keys with an empty map keep a marker row."""
    no_ts = F.lit(None).cast("timestamp")
    no_id = F.lit(None).cast("long")
    fields = profiles.select("key", F.explode("attrs").alias("field", "value")).select(
        "key", "field", "value", _order(0, no_ts, no_id).alias("_order")
    )
    markers = profiles.select(
        "key", F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("value"),
        _order(0, no_ts, no_id).alias("_order"),
    )
    return fields.unionByName(markers)


def write_entries(updates: DataFrame) -> DataFrame:
    return (
        updates.select("key", "updated_at", "update_id", F.explode("attrs").alias("field", "value"))
        .where(F.col("value").isNotNull())
        .select("key", "field", "value", _order(1, F.col("updated_at"), F.col("update_id")).alias("_order"))
    )


def merge_entries(current: DataFrame, incoming: DataFrame) -> DataFrame:
    both = current.unionByName(incoming)
    winners = both.where(F.col("field").isNotNull()).groupBy("key", "field").agg(
        F.max_by(F.struct("value", "_order"), "_order").alias("_w")
    ).select("key", "field", F.col("_w.value").alias("value"), F.col("_w._order").alias("_order"))
    markers = both.where(F.col("field").isNull()).select("key").distinct().select(
        "key", F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("value"),
        F.lit(None).cast(current.schema["_order"].dataType).alias("_order"),
    )
    return winners.unionByName(markers)


def compact_entries(entries: DataFrame) -> DataFrame:
    """Winning entry per (key, field), plus one marker per key without fields."""
    return merge_entries(entries, entries.limit(0))


def store_view(entries: DataFrame) -> DataFrame:
    """The store as ``key, attrs``: one row per key, resolved from all entries."""
    resolved = compact_entries(entries)
    entry = F.when(F.col("field").isNotNull(), F.struct("field", "value"))
    return resolved.groupBy("key").agg(F.map_from_entries(F.collect_list(entry)).alias("attrs"))


def init_store(store: VersionedTable, profiles: DataFrame) -> int:
    return store.create_or_replace(store_entries(profiles))


def upsert_profiles_stream(
    spark: SparkSession,
    raw_dir: str,
    store: VersionedTable,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = 20,
) -> StreamingQuery:
    """Merge each micro-batch of field writes into the versioned store as a new
    version (an append of the batch's entries), compacting every ``compact_every``
    batches."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        incoming = write_entries(batch)
        if incoming.isEmpty():
            return
        store.append(incoming, "merge")
        if compact_every and (batch_id + 1) % compact_every == 0:
            store.commit(compact_entries(store.read()), "merge")

    stream = arrivals(spark, raw_dir, PROFILE_UPDATES_SCHEMA, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(merge)
    return start(writer, trigger)
