"""A keyed attribute store as a table: ``key STRING, attrs MAP<STRING,STRING>``.

Field-level upserts (hash-set semantics), lookups by key, enrichment joins, as-of
(point-in-time) enrichment, and partition-wise enrichment through an external client.
"""

from __future__ import annotations

from typing import Callable, Iterable, Iterator, Mapping, Protocol, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from lakeops.functions.expressions import MICROS_PER_HOUR, attribute, entity_key
from lakeops.operators.joins import hot_keys, lookup_join

ATTRS_TYPE = MapType(StringType(), StringType())
STORE_SCHEMA = StructType(
    [StructField("key", StringType(), False), StructField("attrs", ATTRS_TYPE, False)]
)


def _explode_fields(df: DataFrame, attrs: str = "attrs") -> DataFrame:
    return df.select("*", F.explode(F.col(attrs)).alias("field", "value"))


def upsert_attributes(
    current: DataFrame,
    updates: DataFrame,
    order_by: Sequence[str] = ("updated_at", "update_id"),
) -> DataFrame:
    """Apply field-level writes to a store, like a batch of ``HSET`` calls.

    For each key and field the result is the value of the last update (by
    ``order_by``) carrying the field with a non-NULL value, else the stored value.
    Missing keys are created, unwritten fields kept, no field is removed, and a NULL
    update value never erases. Keys that are stored or receive at least one non-NULL
    field appear once. Reapplying the same updates changes nothing.

    Plan: one aggregation on (key, field) with map-side ``max_by`` (a hot key's many
    writes collapse per task), then a small one on key to rebuild the maps.
    """
    order = F.struct(F.lit(1).alias("source"), *[F.col(c) for c in order_by])
    written = (
        _explode_fields(updates.select("key", "attrs", *order_by))
        .where(F.col("value").isNotNull())
        .select("key", "field", "value", order.alias("_order"))
    )
    stored_order = F.struct(
        F.lit(0).alias("source"),
        *[F.lit(None).cast(updates.schema[c].dataType).alias(c) for c in order_by],
    )
    stored = _explode_fields(current.select("key", "attrs")).select(
        "key", "field", "value", stored_order.alias("_order")
    )
    # every stored key survives, also with an empty map
    present = current.select(
        "key",
        F.lit(None).cast("string").alias("field"),
        F.lit(None).cast("string").alias("value"),
        stored_order.alias("_order"),
    )
    winners = (
        written.unionByName(stored)
        .where(F.col("field").isNotNull())
        .groupBy("key", "field")
        .agg(F.max_by(F.struct("field", "value"), F.col("_order")).alias("entry"))
        .select("key", "entry")
    )
    keys_only = present.select("key", F.lit(None).alias("entry").cast(winners.schema["entry"].dataType))
    return (
        winners.unionByName(keys_only)
        .groupBy("key")
        .agg(F.map_from_entries(F.collect_list("entry")).alias("attrs"))
    )


def lookup_attributes(store: DataFrame, keys: DataFrame) -> DataFrame:
    """All fields of each requested key (like ``HGETALL``); an empty map for an unknown key.

    ``keys`` has a ``key`` column; each distinct key gives one row.
    """
    wanted = keys.select("key").where(F.col("key").isNotNull()).distinct()
    joined = lookup_join(wanted, store.select("key", "attrs"), "key")
    empty = F.create_map().cast(ATTRS_TYPE)
    return joined.select("key", F.coalesce(F.col("attrs"), empty).alias("attrs"))


def enrich(
    facts: DataFrame,
    store: DataFrame,
    key: Column,
    fields: Sequence[str],
) -> DataFrame:
    """Append ``fields`` of the store entry under ``key`` to every fact row.

    One output row per fact row; an unknown key, a missing field or a NULL key gives
    NULL. Only the requested fields leave the store scan, so the join side is narrow.
    """
    dim = store.select(F.col("key").alias("_key"), *[attribute("attrs", f).alias(f) for f in fields])
    return lookup_join(facts.withColumn("_key", key), dim, "_key").drop("_key")


def enrich_by_user(facts: DataFrame, store: DataFrame, fields: Sequence[str] = ("country", "segment")) -> DataFrame:
    """Enrichment keyed by ``'user:' + user_id``, as the event jobs look users up."""
    return enrich(facts, store, entity_key("user:", "user_id"), fields)


def attribute_periods(
    updates: DataFrame,
    fields: Sequence[str] | None = None,
    order_by: Sequence[str] = ("updated_at", "update_id"),
    bucket_micros: int = MICROS_PER_HOUR,
) -> DataFrame:
    """Validity periods per key and field from a feed of field writes.

    Writes apply in ``order_by`` order; only non-NULL values count. A write opens a new
    period when its value differs from the open period's value (or none is open); an
    equal value leaves the period running. A period ends where the next begins
    (``valid_to`` NULL for the last). Two differing writes at one instant give a
    zero-length period, kept. Output: key, field, value, valid_from, valid_to.

    A hot key's writes are never ordered in one task: time is cut into buckets of
    ``bucket_micros``; the value open at each bucket's start and the first period
    start after it come from windows over per-bucket summaries (bounded by the number
    of buckets), and the writes themselves are ordered within (key, field, bucket).
    """
    ts, tie = order_by
    writes = (
        _explode_fields(updates.select("key", "attrs", ts, tie))
        .where(F.col("value").isNotNull())
        .withColumn("_b", F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_micros)))
    )
    if fields is not None:
        writes = writes.where(F.col("field").isin(list(fields)))
    cell = ["key", "field"]
    buckets = writes.groupBy(*cell, "_b").agg(F.max_by("value", F.struct(ts, tie)).alias("_last"))
    over_buckets = Window.partitionBy(*cell).orderBy("_b")
    carried = buckets.select(*cell, "_b", F.lag("_last").over(over_buckets).alias("_carry"))
    in_bucket = Window.partitionBy(*cell, "_b").orderBy(ts, tie)
    marked = writes.join(carried, on=[*cell, "_b"]).withColumn(
        "_prev", F.coalesce(F.lag("value").over(in_bucket), F.col("_carry"))
    )
    starts = marked.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("value")))
    firsts = starts.groupBy(*cell, "_b").agg(F.min(F.struct(ts, tie)).alias("_first"))
    next_first = firsts.select(
        *cell, "_b", F.lead(F.col(f"_first.{ts}")).over(over_buckets).alias("_next_bucket_start")
    )
    return (
        starts.join(next_first, on=[*cell, "_b"])
        .select(
            "key",
            "field",
            "value",
            F.col(ts).alias("valid_from"),
            F.coalesce(F.lead(ts).over(in_bucket), F.col("_next_bucket_start")).alias("valid_to"),
        )
    )


def enrich_as_of(
    facts: DataFrame,
    store: DataFrame,
    updates: DataFrame,
    fields: Sequence[str],
    fact_time: str = "event_time",
    fact_key: Column | None = None,
    order_by: Sequence[str] = ("updated_at", "update_id"),
    bucket_micros: int = MICROS_PER_HOUR,
    salts: int = 16,
    hot_share: float = 0.01,
) -> DataFrame:
    """Point-in-time enrichment: each fact gets the values its key had at ``fact_time``.

    For every fact and field: the last write (by ``order_by``) of the key with write
    time <= fact time carrying the field non-NULL, else the stored value, else NULL.
    One output row per fact row.

    The plan never holds one key's facts in one task. Time is cut into buckets of
    ``bucket_micros``. (1) The last write per (key, field, bucket) is a map-side
    aggregate. (2) The value carried into each bucket is a running ``last`` over those
    per-bucket summaries of a (key, field), whose number is bounded by the number of
    buckets. (3) Within a (key, bucket) the facts and that bucket's writes are ordered
    by time and each fact takes the latest write so far, else the carried-in value.
    A (key, bucket) holding at least ``hot_share`` of a sample of the facts is split
    over ``salts`` tasks by a hash of the fact, each task receiving a copy of that
    bucket's writes, so even one hot hour of one key is spread out.
    """
    ts, tie = order_by
    key_col = fact_key if fact_key is not None else entity_key("user:", "user_id")
    fact_cols = list(facts.columns)
    fields = list(fields)

    def bucket(c: str) -> Column:
        return F.floor(F.unix_micros(F.col(c)) / F.lit(bucket_micros))

    keyed = facts.select(F.struct(*fact_cols).alias("_fact"), key_col.alias("_key"),
                         F.col(fact_time).alias("_t"))
    writes = (
        _explode_fields(updates.select("key", "attrs", ts, tie))
        .where(F.col("value").isNotNull() & F.col("field").isin(fields))
        .select(F.col("key").alias("_key"), "field", "value", ts, tie, bucket(ts).alias("_bucket"))
    )
    # (1) last write of each (key, field, bucket)
    per_bucket = writes.groupBy("_key", "field", "_bucket").agg(
        F.max_by("value", F.struct(ts, tie)).alias("value")
    )
    # (2) value carried into every bucket that has facts, from earlier buckets
    fact_buckets = (
        keyed.where(F.col("_key").isNotNull())
        .select("_key", bucket("_t").alias("_bucket"))
        .distinct()
        .select("_key", "_bucket", F.explode(F.array(*[F.lit(f) for f in fields])).alias("field"))
    )
    seq = per_bucket.select("_key", "field", "_bucket", "value", F.lit(1).alias("_kind")).unionByName(
        fact_buckets.select(
            "_key", "field", "_bucket", F.lit(None).cast("string").alias("value"), F.lit(0).alias("_kind")
        )
    )
    running = (
        Window.partitionBy("_key", "field")
        .orderBy("_bucket", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = (
        seq.withColumn("_carry", F.last("value", ignorenulls=True).over(running))
        .where(F.col("_kind") == 0)
        .groupBy("_key", "_bucket")
        .agg(F.map_from_entries(F.collect_list(F.struct("field", "_carry"))).alias("_carry"))
    )
    # (3) inside a (key, bucket): each fact sees the bucket's writes at or before its time
    fact_rows = keyed.where(F.col("_key").isNotNull()).select(
        "_fact", "_key", bucket("_t").alias("_bucket"), "_t",
        F.lit(None).cast(updates.schema[tie].dataType).alias("_tie"), F.lit(1).alias("_kind"),
        *[F.lit(None).cast("string").alias(f"_w_{f}") for f in fields],
    )
    write_rows = writes.select(
        F.lit(None).cast(keyed.schema["_fact"].dataType).alias("_fact"), "_key", "_bucket",
        F.col(ts).alias("_t"), F.col(tie).alias("_tie"), F.lit(0).alias("_kind"),
        *[F.when(F.col("field") == f, F.col("value")).alias(f"_w_{f}") for f in fields],
    )
    groups = fact_rows.select(F.struct("_key", "_bucket").alias("_g"))
    hot = F.broadcast(hot_keys(groups, "_g", share=hot_share).withColumn("_hot", F.lit(True)))
    fact_rows = (
        fact_rows.withColumn("_g", F.struct("_key", "_bucket"))
        .join(hot, on="_g", how="left")
        .withColumn(
            "_salt",
            F.when(F.col("_hot"), F.pmod(F.xxhash64("_fact", "_t"), F.lit(salts))).otherwise(F.lit(0)),
        )
        .drop("_g", "_hot")
    )
    write_rows = (
        write_rows.withColumn("_g", F.struct("_key", "_bucket"))
        .join(hot, on="_g", how="left")
        .withColumn(
            "_salt",
            F.explode(
                F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
            ),
        )
        .drop("_g", "_hot")
    )
    within_bucket = (
        Window.partitionBy("_key", "_bucket", "_salt")
        .orderBy("_t", "_kind", "_tie")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    seen = fact_rows.unionByName(write_rows).select(
        "_fact", "_key", "_bucket", "_kind",
        *[F.last(f"_w_{f}", ignorenulls=True).over(within_bucket).alias(f"_w_{f}") for f in fields],
    ).where(F.col("_kind") == 1)
    stored = store.select(
        F.col("key").alias("_key"), *[attribute("attrs", f).alias(f"_s_{f}") for f in fields]
    )
    with_carry = seen.join(carried, on=["_key", "_bucket"], how="left")
    resolved = lookup_join(with_carry, stored, "_key").select(
        "_fact",
        *[
            F.coalesce(F.col(f"_w_{f}"), F.try_element_at("_carry", F.lit(f)), F.col(f"_s_{f}")).alias(f)
            for f in fields
        ],
    )
    unkeyed = keyed.where(F.col("_key").isNull()).select(
        "_fact", *[F.lit(None).cast("string").alias(f) for f in fields]
    )
    return resolved.unionByName(unkeyed).select(
        *[F.col(f"_fact.{c}").alias(c) for c in fact_cols], *fields
    )


class AttributeClient(Protocol):
    """A read-only client of an external key-value store of attribute hashes."""

    def fetch(self, keys: Sequence[str]) -> Mapping[str, Mapping[str, str]]:
        """Fields of each found key; keys that are absent may be left out."""


def enrich_with_client(
    df: DataFrame,
    key: Column,
    fields: Sequence[str],
    client_factory: Callable[[], AttributeClient],
) -> DataFrame:
    """Append ``fields`` looked up in an external store, asking for every key once.

    The distinct keys are dealt out in key order, so that each task asks for one range of
    them, in one batched request per Arrow batch, and what the store returned is joined to
    the rows. The number of requests follows the number of keys, not that of rows. The
    schema is declared, so empty input, all-miss input and all-NULL columns are well
    formed. Same result as :func:`enrich` for a store with the same content, under any
    partitioning. ``client_factory`` must be self-contained (it is shipped to the workers).
    """
    field_list = list(fields)
    names = ["_key"] + [f"_field{i}" for i in range(len(field_list))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = None
        for batch in batches:
            keys = batch.column(0).to_pylist()
            if not keys:
                continue
            if client is None:
                client = client_factory()
            found = client.fetch(keys)
            columns = [pa.array([(found.get(k) or {}).get(f) for k in keys], type=pa.string()) for f in field_list]
            yield pa.RecordBatch.from_arrays([pa.array(keys, type=pa.string()), *columns], names=names)

    keyed = df.withColumn("_key", key)
    wanted = keyed.select("_key").where(F.col("_key").isNotNull()).distinct()
    wanted = wanted.repartitionByRange("_key").sortWithinPartitions("_key")
    found = wanted.mapInArrow(run, StructType([StructField(n, StringType(), True) for n in names]))
    joined = lookup_join(keyed, found, "_key")
    return joined.select(*df.columns, *[F.col(n).alias(f) for n, f in zip(names[1:], field_list)])


def map_partitions(
    df: DataFrame,
    fn: Callable[[Iterable[dict]], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Run a row-wise partition function and name its output with a declared schema.

    ``fn`` receives an iterator of row dicts and yields tuples in ``schema`` order.
    Rows travel in Arrow batches; the schema is never inferred from the output.
    """
    if isinstance(schema, str):
        schema = df.sparkSession.createDataFrame([], schema).schema
    names = [f.name for f in schema.fields]
    arrow_schema = pa.schema(
        [pa.field(f.name, _arrow_type(f.dataType), nullable=True) for f in schema.fields]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                yield from batch.to_pylist()

        chunk: list[tuple] = []
        for out in fn(rows()):
            chunk.append(tuple(out))
            if len(chunk) >= 10_000:
                yield _to_batch(chunk, names, arrow_schema)
                chunk = []
        if chunk:
            yield _to_batch(chunk, names, arrow_schema)

    return df.mapInArrow(run, schema)


def _to_batch(rows: list[tuple], names: list[str], schema: pa.Schema) -> pa.RecordBatch:
    cols = list(zip(*rows)) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), type=schema.field(i).type) for i, c in enumerate(cols)], schema=schema
    )


def _arrow_type(t):
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(t)
