import pytest

from lakeops.plans import profiles_sql
from tests.oracle import assert_same, duck

CASES = [
    ("run_profile_upsert", "PROFILE_UPSERT_SQL"),
    ("run_profile_lookup", "PROFILE_LOOKUP_SQL"),
    ("run_profile_flatten", "PROFILE_FLATTEN_SQL"),
    ("run_profile_field_coverage", "PROFILE_FIELD_COVERAGE_SQL"),
    ("run_profile_history", "PROFILE_HISTORY_SQL"),
    ("run_profile_changes", "PROFILE_CHANGES_SQL"),
    ("run_purchase_history_to_profiles", "PURCHASE_HISTORY_TO_PROFILES_SQL"),
]


def test_upsert_is_idempotent_and_keeps_fields(spark):
    from lakeops.operators.attributes import upsert_attributes
    # made-up store content and feed
    store = spark.createDataFrame(
        [("user:42", {"country": "RU", "segment": "premium"}), ("user:17", {"country": "KZ", "segment": "standard"}),
         ("user:5", {})],
        "key string, attrs map<string,string>")
    feed = spark.createDataFrame(
        [(1, "user:17", {"segment": "premium"}, "2024-01-01 00:00:00"),
         (2, "user:17", {"segment": None}, "2024-01-02 00:00:00"),
         (3, "user:9", {"lang": "de"}, "2024-01-01 00:00:00"),
         (4, "user:8", {"lang": None}, "2024-01-01 00:00:00")],
        "update_id long, key string, attrs map<string,string>, updated_at string",
    ).selectExpr("update_id", "key", "attrs", "cast(updated_at as timestamp) updated_at")
    once = upsert_attributes(store, feed)
    twice = upsert_attributes(once, feed)
    rows = {r["key"]: r["attrs"] for r in once.collect()}
    assert rows == {"user:42": {"country": "RU", "segment": "premium"},
                    "user:17": {"country": "KZ", "segment": "premium"},
                    "user:5": {}, "user:9": {"lang": "de"}}
    assert {r["key"]: r["attrs"] for r in twice.collect()} == rows


@pytest.mark.parametrize("bucket_micros", [1, 60_000_000, 366 * 86_400_000_000])
def test_periods_do_not_depend_on_bucket_size(spark, odd, bucket_micros):
    from lakeops.operators.attributes import attribute_periods
    updates = spark.read.parquet(f"{odd}/profile_updates.parquet")
    assert_same(attribute_periods(updates, bucket_micros=bucket_micros), duck(odd), profiles_sql.PROFILE_HISTORY_SQL)


@pytest.mark.parametrize("bucket_micros", [60_000_000, 366 * 86_400_000_000])
def test_as_of_does_not_depend_on_bucket_size(spark, odd, bucket_micros):
    from lakeops.operators.attributes import enrich_as_of
    from lakeops.plans import events_sql
    ev = spark.read.parquet(f"{odd}/app_events.parquet").select("event_id", "user_id", "event_time", "amount")
    prof = spark.read.parquet(f"{odd}/profiles.parquet")
    upd = spark.read.parquet(f"{odd}/profile_updates.parquet")
    got = enrich_as_of(ev, prof, upd, ["country", "segment"], bucket_micros=bucket_micros)
    assert_same(got, duck(odd), events_sql.ENRICH_EVENTS_AS_OF_SQL)


def test_as_of_with_every_group_salted(spark, odd):
    """Salting every sampled (key, hour) group must not change any row."""
    from lakeops.operators.attributes import enrich_as_of
    from lakeops.plans import events_sql
    ev = spark.read.parquet(f"{odd}/app_events.parquet").select("event_id", "user_id", "event_time", "amount")
    prof = spark.read.parquet(f"{odd}/profiles.parquet")
    upd = spark.read.parquet(f"{odd}/profile_updates.parquet")
    got = enrich_as_of(ev, prof, upd, ["country", "segment"], salts=4, hot_share=1e-6)
    assert_same(got, duck(odd), events_sql.ENRICH_EVENTS_AS_OF_SQL)
