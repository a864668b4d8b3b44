"""App-event jobs: activity, revenue, sessions, funnels, deduplication and enrichment.

Dates and hours come from ``event_time`` in UTC whatever the session time zone.
The event table is skewed (one load-test account holds a large share of the rows),
so every per-user computation either aggregates first (Spark combines a user's rows
inside each task before the shuffle) or works on a grain bounded by the fixed time
span (sessions), and enrichment uses the size-checked, hot-key-splitting lookup join.
"""

from __future__ import annotations

import datetime as dt
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeops.functions.expressions import MICROS_PER_HOUR, entity_key, utc_date, utc_hour
from lakeops.operators.attributes import (
    AttributeClient,
    enrich_as_of,
    enrich_by_user,
    enrich_with_client,
)
from lakeops.operators.dedup import earliest_per_key
from lakeops.operators.profile import ranked_top
from lakeops.operators.ranking import equal_groups, global_positions
from lakeops.operators.versioned import VersionedTable
from lakeops.session import fresh_location, stored
from lakeops.sources.parquet import read_table

SESSION_GAP_MINUTES = 30
LATE_AFTER_SECONDS = 3600
ENRICH_FIELDS = ("country", "segment")
SKETCH_BITS = 14
ACTIVITY_DAYS = (7, 30)


def _amount_of(event_type: str):
    return F.when(F.col("event_type") == event_type, F.col("amount"))


def daily_user_activity(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id", utc_date("event_time").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("event_type") == "purchase", 1)).alias("purchases"),
            F.sum("amount").alias("amount_sum"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )


def net_amount_per_user(events: DataFrame) -> DataFrame:
    """Sum of non-NULL amounts per non-NULL user; users with no amount left out."""
    return (
        events.where(F.col("user_id").isNotNull() & F.col("amount").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("amount").alias("net_amount"))
    )


def top_spenders(events: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("net_amount").desc(), F.col("user_id").asc()]
    return ranked_top(net_amount_per_user(events), n, order).select("rank", "user_id", "net_amount")


def user_sessions(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions per user: a new one starts after more than ``gap_minutes`` of silence.

    Events are first reduced to buckets of ``gap_minutes`` per user (min and max time,
    counts, sums). Two events in one bucket are never more than the gap apart, so
    they share a session, and a user's bucket count is bounded by the time span,
    not by how many events the user has: the per-user window stays small even for
    the hottest account.
    """
    gap = gap_minutes * 60 * 1_000_000
    buckets = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id", F.floor(F.unix_micros("event_time") / F.lit(gap)).alias("_bucket"))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.count(F.lit(1)).alias("events"),
            F.sum("amount").alias("amount_sum"),
        )
    )
    return join_sessions(buckets.drop("_bucket"), gap_minutes)


def join_sessions(sessions: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Join a user's sessions that overlap or lie at most ``gap_minutes`` apart."""
    by_start = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    silence = F.unix_micros("session_start") - F.unix_micros(reached)
    starts = reached.isNull() | (silence > gap_minutes * 60 * 1_000_000)
    numbered = sessions.withColumn("_new", starts.cast("int")).withColumn(
        "_session", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("user_id", "_session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("amount_sum").alias("amount_sum"),
    ).drop("_session")


def monthly_cohort_retention(events: DataFrame) -> DataFrame:
    """Share of the users who started in one month that is active in each later month.

    Each user is reduced to their set of active months before anything is counted.
    """
    month = F.trunc(utc_date("event_time"), "month")
    users = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.collect_set(month).alias("_months"))
    active = users.select(F.array_min("_months").alias("cohort_month"), F.explode("_months").alias("_month"))
    since = F.months_between("_month", "cohort_month").cast("int").alias("months_since")
    counts = active.groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("active_users"))
    size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month", "months_since", size.alias("cohort_size"), "active_users", (F.col("active_users") / size).alias("retention")
    )


def daily_revenue_by_currency(events: DataFrame) -> DataFrame:
    purchases = F.coalesce(F.sum(_amount_of("purchase")), F.lit(0.0))
    refunds = F.coalesce(F.sum(_amount_of("refund")), F.lit(0.0))
    return (
        events.groupBy(utc_date("event_time").alias("event_date"), "currency")
        .agg(purchases.alias("purchases"), refunds.alias("refunds"))
        .withColumn("net", F.col("purchases") + F.col("refunds"))
    )


def late_arrival_profile(events: DataFrame, late_after_s: int = LATE_AFTER_SECONDS) -> DataFrame:
    delay = F.expr("(unix_micros(ingested_at) - unix_micros(event_time)) div 1000000")
    return (
        events.select(utc_date("event_time").alias("event_date"), delay.alias("_delay"))
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_delay") > late_after_s, 1)).alias("late_rows"),
            F.max("_delay").alias("max_delay_s"),
        )
        .withColumn("p_late", F.col("late_rows") / F.col("rows"))
    )


def first_purchase_per_user(events: DataFrame) -> DataFrame:
    """Each user's earliest purchase (ties to the smallest event_id), map-side reduced."""
    purchases = events.where(F.col("user_id").isNotNull() & (F.col("event_type") == "purchase"))
    picked = purchases.groupBy("user_id").agg(
        F.min(F.struct("event_time", "event_id", "amount")).alias("_first")
    )
    return picked.select(
        "user_id", F.col("_first.event_id").alias("event_id"),
        F.col("_first.event_time").alias("event_time"), F.col("_first.amount").alias("amount"),
    )


def spend_deciles(events: DataFrame, groups: int = 10) -> DataFrame:
    """Users in ``groups`` equal-sized groups by net amount (then user_id), ascending.

    Positions come from a range-partitioned sort with per-partition offsets, so no
    single task sees all users.
    """
    per_user = net_amount_per_user(events)
    positioned = global_positions(per_user, [F.col("net_amount").asc(), F.col("user_id").asc()])
    total = positioned.count()
    return positioned.select(
        "user_id", "net_amount", equal_groups(F.col("_pos"), total, groups).alias("decile")
    )


def event_type_funnel(events: DataFrame) -> DataFrame:
    """Distinct viewers, adders, buyers and full-funnel users per day.

    First one row per (day, user) with three flags (combined map-side), then counts.
    """
    per_user = (
        events.where(F.col("user_id").isNotNull())
        .groupBy(utc_date("event_time").alias("event_date"), "user_id")
        .agg(
            F.max((F.col("event_type") == "view").cast("int")).alias("v"),
            F.max((F.col("event_type") == "add_to_cart").cast("int")).alias("a"),
            F.max((F.col("event_type") == "purchase").cast("int")).alias("p"),
        )
    )
    return per_user.groupBy("event_date").agg(
        F.sum("v").cast("long").alias("viewers"),
        F.sum("a").cast("long").alias("adders"),
        F.sum("p").cast("long").alias("buyers"),
        F.count(F.when((F.col("v") == 1) & (F.col("a") == 1) & (F.col("p") == 1), 1)).alias("full_funnel"),
    )


def events_unknown_users(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Users with events but no profile: aggregate per user first, then an anti join
    of those (one row per user) against the profile keys."""
    per_user = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("events"), F.sum("amount").alias("amount_sum"))
        .withColumn("key", entity_key("user:", "user_id"))
    )
    return per_user.join(profiles.select("key"), on="key", how="left_anti").select(
        "user_id", "events", "amount_sum"
    )


def busiest_users(events: DataFrame, n: int = 20) -> DataFrame:
    """Top users by rows and their share of all rows (NULL-user rows in the total)."""
    total = events.agg(F.count(F.lit(1))).scalar()
    counts = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events")
    )
    top = ranked_top(counts, n, [F.col("events").desc(), F.col("user_id").asc()])
    return top.select("rank", "user_id", "events", (F.col("events") / total).alias("share"))


def approx_distinct_users_daily(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct users per day (relative standard deviation ``rsd``)."""
    return events.groupBy(utc_date("event_time").alias("event_date")).agg(
        F.approx_count_distinct("user_id", rsd).alias("users")
    )


def approx_amount_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile purchase amount per currency from mergeable
    quantile summaries (rank error at most 1/accuracy of the group's count)."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        events.where((F.col("event_type") == "purchase") & F.col("amount").isNotNull())
        .groupBy("currency")
        .agg(q.alias("q"))
        .select("currency", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_top_users(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Users holding at least ``share`` of the rows with a user, in one aggregation.

    Per-user counts are combined map-side; the threshold is a scalar over the same
    counts, so the table is scanned once. Counts are exact, well inside the allowed
    error of a heavy-hitter sketch.
    """
    counts = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("est_events")
    )
    total = counts.agg(F.sum("est_events")).scalar()
    return counts.where(F.col("est_events") >= total * share)


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per event_id: the copy with the earliest ingested_at."""
    return earliest_per_key(events, ["event_id"], ["ingested_at"])


def merge_event_batch(table: VersionedTable, batch: DataFrame) -> int | None:
    """Insert a batch's new event ids into the event table as one atomic commit.

    Within the batch the earliest copy of an id wins; ids already in the table are
    ignored, so merging the same batch again commits nothing new. Only the new rows
    are written (an append commit); the existing table is read for its ids alone.
    """
    first = dedup_events(batch)
    if not table.exists():
        return table.create_or_replace(first)
    known = table.read().select("event_id")
    fresh = first.join(known, on="event_id", how="left_anti")
    if fresh.isEmpty():
        return None
    return table.append(fresh, "merge")


def upsert_events_in_batches(
    table: VersionedTable, events: DataFrame, cut_offs: Sequence[dt.datetime], replay: Sequence[int] = ()
) -> DataFrame:
    """Merge consecutive ``ingested_at`` slices of ``events`` into ``table`` in order.

    ``replay`` lists slice numbers merged a second time (as after a failure).
    """
    bounds = [None, *cut_offs, None]
    order = list(range(len(bounds) - 1))
    for i in replay:
        order.insert(order.index(i) + 1, i)
    for i in order:
        lo, hi = bounds[i], bounds[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("ingested_at") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("ingested_at") < F.lit(hi))
        merge_event_batch(table, events.where(cond))
    return table.read()


def hourly_revenue_by_currency(events: DataFrame) -> DataFrame:
    """Hourly event counts and amounts per currency over the whole table.

    The batch counterpart of the streaming hourly revenue, used to reconcile it:
    once the stream has consumed a period, both give the same rows for it.
    """
    return (
        events.groupBy(F.window("event_time", "1 hour"), "currency")
        .agg(F.count(F.lit(1)).alias("events"), F.sum("amount").alias("amount_sum"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "currency",
            "events",
            "amount_sum",
        )
    )


def enrich_events(events: DataFrame, profiles: DataFrame) -> DataFrame:
    facts = events.select("event_id", "user_id", "amount")
    return enrich_by_user(facts, profiles, ENRICH_FIELDS)


def enrich_events_external(events: DataFrame, client_factory: Callable[[], AttributeClient]) -> DataFrame:
    facts = events.select("event_id", "user_id", "amount")
    return enrich_with_client(facts, entity_key("user:", "user_id"), ENRICH_FIELDS, client_factory)


def enrich_events_as_of(events: DataFrame, profiles: DataFrame, updates: DataFrame) -> DataFrame:
    facts = events.select("event_id", "user_id", "event_time", "amount")
    return enrich_as_of(facts, profiles, updates, ENRICH_FIELDS)


def abandoned_carts(events: DataFrame, profiles: DataFrame, within_hours: int = 24) -> DataFrame:
    """Cart additions that no purchase of the same user followed within ``within_hours``,
    with the user's country and segment.

    Re-delivered additions count once; additions too close to the latest event to be decided
    are left out.
    """
    latest = events.agg(F.max(F.unix_micros("event_time"))).first()[0]
    return enrich_by_user(unanswered_carts(events, latest, within_hours), profiles, ENRICH_FIELDS)


def unanswered_carts(events: DataFrame, latest: int | None, within_hours: int = 24) -> DataFrame:
    """Distinct cart additions (event_id, user_id, event_time) whose ``within_hours`` ended by
    ``latest`` (microseconds) without a purchase of the same user.

    The next purchase is looked for in two steps that no hot user can overload: among the
    rows of the same user and hour, and then in the first purchases of the user's following
    hours, of which there is one row each.
    """
    span = within_hours * MICROS_PER_HOUR
    rows = events.where(F.col("event_type").isin("add_to_cart", "purchase") & F.col("user_id").isNotNull()).select(
        F.when(F.col("event_type") == "add_to_cart", F.struct("event_id", "event_time")).alias("addition"),
        "user_id",
        F.unix_micros("event_time").alias("at"),
        utc_hour("event_time").alias("hour"),
    )
    purchase = F.when(F.col("addition").isNull(), F.col("at"))
    later = Window.partitionBy("user_id", "hour").orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    same_hour = rows.distinct().withColumn("next", F.min(purchase).over(later)).where(F.col("addition").isNotNull())
    unanswered = same_hour.where(F.col("next").isNull() & (F.col("at") <= F.lit(latest) - span)).drop("next")
    hours = rows.groupBy("user_id", "hour").agg(F.min(purchase).alias("first"))
    following = Window.partitionBy("user_id").orderBy("hour").rangeBetween(1, within_hours)
    hours = hours.select("user_id", "hour", F.min("first").over(following).alias("next"))
    abandoned = F.col("next").isNull() | (F.col("next") > F.col("at") + span)
    return unanswered.join(hours, on=["user_id", "hour"]).where(abandoned).select("addition.event_id", "user_id", "addition.event_time")


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """One row (event_date, users) per day with events; ``users`` is a HyperLogLog sketch of
    the day's users, of at most 2^``SKETCH_BITS`` bytes."""
    return events.groupBy(utc_date("event_time").alias("event_date")).agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))


def distinct_users_by_range(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """The estimated number of distinct users in each range of days (first_day, last_day),
    from stored daily sketches alone. Days without a sketch count as empty."""
    days = ranges.distinct().withColumn("event_date", F.explode(F.sequence("first_day", "last_day")))
    merged = days.join(sketches, on="event_date", how="left").groupBy("first_day", "last_day").agg(F.hll_union_agg("users").alias("users"))
    return merged.withColumn("users", F.coalesce(F.hll_sketch_estimate("users"), F.lit(0)).cast("long"))


def trailing_ranges(days: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """For every ``event_date``, the ranges of so many days that end with it."""
    length = F.explode(F.array(*map(F.lit, lengths))).alias("length")
    return days.select("event_date", length).select(
        F.date_sub("event_date", F.col("length") - 1).alias("first_day"), F.col("event_date").alias("last_day")
    )


def refund_ratio_by_segment(events: DataFrame, profiles: DataFrame) -> DataFrame:
    facts = events.select("user_id", "event_type", "amount")
    enriched = enrich_by_user(facts, profiles, ("segment",))
    return (
        enriched.groupBy("segment")
        .agg(
            F.coalesce(F.sum(_amount_of("purchase")), F.lit(0.0)).alias("purchase_amount"),
            F.coalesce(F.sum(F.abs(_amount_of("refund"))), F.lit(0.0)).alias("refund_amount"),
        )
        .withColumn(
            "refund_ratio",
            F.when(F.col("purchase_amount") != 0, F.col("refund_amount") / F.col("purchase_amount")),
        )
    )


def revenue_by_country_segment(events: DataFrame, profiles: DataFrame) -> DataFrame:
    facts = events.select("user_id", "amount")
    enriched = enrich_by_user(facts, profiles, ENRICH_FIELDS)
    per_user = enriched.groupBy("country", "segment", "user_id").agg(
        F.count(F.lit(1)).alias("events"), F.sum("amount").alias("amount_sum")
    )
    return per_user.groupBy("country", "segment").agg(
        F.sum("events").alias("events"),
        F.count("user_id").alias("users"),
        F.sum("amount_sum").alias("amount_sum"),
    )


# -- run on a folder of tables ------------------------------------------------------------
def _events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "app_events")


def _profiles(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "profiles")


def run_daily_user_activity(spark: SparkSession, base: str) -> DataFrame:
    return daily_user_activity(_events(spark, base))


def run_top_spenders(spark: SparkSession, base: str) -> DataFrame:
    return top_spenders(_events(spark, base))


def run_user_sessions(spark: SparkSession, base: str) -> DataFrame:
    return user_sessions(_events(spark, base))


def run_monthly_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    return monthly_cohort_retention(_events(spark, base))


def run_daily_revenue_by_currency(spark: SparkSession, base: str) -> DataFrame:
    return daily_revenue_by_currency(_events(spark, base))


def run_refund_ratio_by_segment(spark: SparkSession, base: str) -> DataFrame:
    return refund_ratio_by_segment(_events(spark, base), _profiles(spark, base))


def run_late_arrival_profile(spark: SparkSession, base: str) -> DataFrame:
    return late_arrival_profile(_events(spark, base))


def run_first_purchase_per_user(spark: SparkSession, base: str) -> DataFrame:
    return first_purchase_per_user(_events(spark, base))


def run_spend_deciles(spark: SparkSession, base: str) -> DataFrame:
    return spend_deciles(_events(spark, base))


def run_event_type_funnel(spark: SparkSession, base: str) -> DataFrame:
    return event_type_funnel(_events(spark, base))


def run_events_unknown_users(spark: SparkSession, base: str) -> DataFrame:
    return events_unknown_users(_events(spark, base), _profiles(spark, base))


def run_revenue_by_country_segment(spark: SparkSession, base: str) -> DataFrame:
    return revenue_by_country_segment(_events(spark, base), _profiles(spark, base))


def run_hourly_revenue_by_currency(spark: SparkSession, base: str) -> DataFrame:
    return hourly_revenue_by_currency(_events(spark, base))


def run_events_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Write the deduplicated events as a table and return it read back."""
    first = dedup_events(_events(spark, base))
    target = fresh_location(spark, "events-dedup")
    first.write.parquet(target)
    return spark.read.schema(first.schema).parquet(target)


def run_busiest_users(spark: SparkSession, base: str) -> DataFrame:
    return busiest_users(_events(spark, base))


def run_approx_distinct_users_daily(spark: SparkSession, base: str) -> DataFrame:
    return approx_distinct_users_daily(_events(spark, base))


def run_approx_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx_amount_quantiles(_events(spark, base))


def run_approx_top_users(spark: SparkSession, base: str) -> DataFrame:
    return approx_top_users(_events(spark, base))


def run_events_upsert_by_id(spark: SparkSession, base: str) -> DataFrame:
    """Merge quarterly ``ingested_at`` slices, replaying the second slice once."""
    table = VersionedTable(spark, fresh_location(spark, "events-by-id"))
    utc = dt.timezone.utc
    cut_offs = [dt.datetime(2024, m, 1, tzinfo=utc) for m in (4, 7, 10)]
    return upsert_events_in_batches(table, _events(spark, base), cut_offs, replay=[1])


def run_enrich_events(spark: SparkSession, base: str) -> DataFrame:
    return enrich_events(_events(spark, base), _profiles(spark, base))


def run_enrich_events_as_of(spark: SparkSession, base: str) -> DataFrame:
    return enrich_events_as_of(
        _events(spark, base), _profiles(spark, base), read_table(spark, base, "profile_updates")
    )


def run_abandoned_carts(spark: SparkSession, base: str) -> DataFrame:
    return abandoned_carts(_events(spark, base), _profiles(spark, base))


def run_distinct_users_by_range(spark: SparkSession, base: str) -> DataFrame:
    """Weekly and monthly active users for every day with events, from a stored table of sketches."""
    sketches = stored(daily_user_sketches(_events(spark, base)), "daily-users")
    return distinct_users_by_range(sketches, trailing_ranges(sketches, ACTIVITY_DAYS))
