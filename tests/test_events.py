import pytest
from pyspark.sql import functions as F

from lakeops.plans import events, events_sql
from tests.oracle import assert_same, duck, duck_rows, spark_rows

CASES = [
    ("run_daily_user_activity", "DAILY_USER_ACTIVITY_SQL"),
    ("run_top_spenders", "TOP_SPENDERS_SQL"),
    ("run_user_sessions", "USER_SESSIONS_SQL"),
    ("run_monthly_cohort_retention", "MONTHLY_COHORT_RETENTION_SQL"),
    ("run_daily_revenue_by_currency", "DAILY_REVENUE_BY_CURRENCY_SQL"),
    ("run_late_arrival_profile", "LATE_ARRIVAL_PROFILE_SQL"),
    ("run_first_purchase_per_user", "FIRST_PURCHASE_PER_USER_SQL"),
    ("run_spend_deciles", "SPEND_DECILES_SQL"),
    ("run_event_type_funnel", "EVENT_TYPE_FUNNEL_SQL"),
    ("run_events_unknown_users", "EVENTS_UNKNOWN_USERS_SQL"),
    ("run_busiest_users", "BUSIEST_USERS_SQL"),
    ("run_enrich_events", "ENRICH_EVENTS_SQL"),
    ("run_refund_ratio_by_segment", "REFUND_RATIO_BY_SEGMENT_SQL"),
    ("run_revenue_by_country_segment", "REVENUE_BY_COUNTRY_SEGMENT_SQL"),
    ("run_enrich_events_as_of", "ENRICH_EVENTS_AS_OF_SQL"),
    ("run_abandoned_carts", "ABANDONED_CARTS_SQL"),
    ("run_hourly_revenue_by_currency", "HOURLY_REVENUE_BY_CURRENCY_SQL"),
]


@pytest.mark.parametrize("fn,sql", CASES)
def test_matches_check_sql(spark, odd, fn, sql):
    df = getattr(events, fn)(spark, odd)
    assert_same(df, duck(odd), getattr(events_sql, sql))


@pytest.mark.parametrize("fn", ["run_events_dedup", "run_events_upsert_by_id"])
def test_one_row_per_event_id_from_first_arrival(spark, odd, fn):
    df = getattr(events, fn)(spark, odd)
    got = spark_rows(df.select("event_id", "ingested_at"))
    want = duck_rows(duck(odd), events_sql.EVENTS_FIRST_ARRIVAL_KEYS_SQL)
    assert got == want
    assert df.columns == ["event_id", "user_id", "amount", "currency", "event_type",
                          "event_time", "ingested_at", "props"]


def test_enrichment_without_broadcast(spark, odd):
    """A shuffled join gives the same rows."""
    from lakeops.operators.attributes import enrich
    from lakeops.functions.expressions import entity_key
    ev = spark.read.parquet(f"{odd}/app_events.parquet").select("event_id", "user_id", "amount")
    prof = spark.read.parquet(f"{odd}/profiles.parquet")
    a = enrich(ev, prof.hint("merge"), entity_key("user:", "user_id"), ["country", "segment"])
    assert_same(a, duck(odd), events_sql.ENRICH_EVENTS_SQL)


def test_approx_distinct_users_within_five_percent(spark, odd):
    got = {r[0]: r[1] for r in events.run_approx_distinct_users_daily(spark, odd).collect()}
    want = dict(duck(odd).execute(
        "SELECT CAST(timezone('UTC', event_time) AS DATE), count(DISTINCT user_id) FROM app_events GROUP BY 1"
    ).fetchall())
    assert set(got) == set(want)
    for d, n in want.items():
        assert (got[d] == 0) if n == 0 else abs(got[d] - n) <= 0.05 * n


def _rank_ok(values, v, q):
    n = len(values)
    return (sum(x <= v for x in values) >= (q - 0.01) * n
            and sum(x >= v for x in values) >= (1 - q - 0.01) * n and v in values)


def test_approx_amount_quantiles_rank_error(spark, odd):
    rows = duck(odd).execute(
        "SELECT currency, list(amount) FROM app_events WHERE event_type='purchase' AND amount IS NOT NULL GROUP BY 1"
    ).fetchall()
    want = {c: v for c, v in rows}
    got = events.run_approx_amount_quantiles(spark, odd).collect()
    assert {r["currency"] for r in got} == set(want)
    for r in got:
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(want[r["currency"]], r[col], q)


def test_approx_top_users_bounds(spark, odd):
    con = duck(odd)
    counts = dict(con.execute("SELECT user_id, count(*) FROM app_events WHERE user_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r[0]: r[1] for r in events.run_approx_top_users(spark, odd).collect()}
    for u, c in counts.items():
        if c >= 0.015 * n:
            assert u in got
        if c < 0.005 * n:
            assert u not in got
    for u, est in got.items():
        assert abs(est - counts[u]) <= 0.005 * n


def test_sessions_match_brute_force_with_hot_user_and_exact_gaps(spark):
    import datetime as dt
    import random
    # made-up events: one heavy user, equal timestamps, gaps of exactly 30 minutes and 30 minutes + 1 µs
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    t = base
    for i in range(3000):
        t = t + random.Random(i).choice([dt.timedelta(0), dt.timedelta(minutes=30),
                                         dt.timedelta(minutes=30, microseconds=1), dt.timedelta(seconds=7),
                                         dt.timedelta(hours=5)])
        rows.append((i, 1, float(i % 5) if i % 4 else None, t))
    for u in range(2, 30):
        rows.append((10_000 + u, u, 1.0, base + dt.timedelta(minutes=u)))
        rows.append((20_000 + u, u, None, base + dt.timedelta(minutes=u + 31)))
    rows.append((99_999, None, 5.0, base))
    df = spark.createDataFrame(rows, "event_id long, user_id long, amount double, event_time timestamp")
    got = sorted((r["user_id"], r["session_start"], r["session_end"], r["events"], r["amount_sum"])
                 for r in events.user_sessions(df).collect())

    want = []
    by_user = {}
    for _, u, a, ts in rows:
        if u is not None:
            by_user.setdefault(u, []).append((ts, a))
    for u, evs in by_user.items():
        evs.sort(key=lambda x: x[0])
        start = prev = evs[0][0]
        n, amounts = 0, []
        for ts, a in evs:
            if ts - prev > dt.timedelta(minutes=30):
                want.append((u, start, prev, n, sum(amounts) if amounts else None))
                start, n, amounts = ts, 0, []
            n += 1
            if a is not None:
                amounts.append(a)
            prev = ts
        want.append((u, start, prev, n, sum(amounts) if amounts else None))

    def plain(rows_):
        return sorted((u, s.replace(tzinfo=None) if s.tzinfo else s, e.replace(tzinfo=None) if e.tzinfo else e, n, a)
                      for u, s, e, n, a in rows_)

    want_utc = [(u, s.astimezone(dt.timezone.utc).replace(tzinfo=None), e.astimezone(dt.timezone.utc).replace(tzinfo=None), n, a)
                for u, s, e, n, a in want]
    assert plain(got) == sorted(want_utc)


def test_distinct_users_of_day_ranges(spark):
    from tests.oracle import sf_dir_path
    base = sf_dir_path("sf0.01")
    found = {(r[0], r[1]): r[2] for r in events.run_distinct_users_by_range(spark, base).collect()}
    exact = duck(base).execute("""
        WITH d AS (SELECT DISTINCT event_time::DATE AS day, user_id FROM app_events),
        r AS (SELECT DISTINCT day - n + 1 AS first_day, day AS last_day FROM d, (VALUES (7), (30)) t(n))
        SELECT first_day::DATE, last_day, count(DISTINCT user_id) FROM r JOIN d ON day BETWEEN first_day AND last_day GROUP BY 1, 2
    """).fetchall()
    assert len(found) == len(exact)
    assert all(abs(found[first, last] - users) <= 0.05 * users for first, last, users in exact)


def test_day_ranges_without_users_are_empty(spark):
    import datetime as dt
    day = dt.datetime(2024, 5, 5, 12)
    rows = spark.createDataFrame([(None, day), (1, day + dt.timedelta(9)), (1, day + dt.timedelta(10))], "user_id long, event_time timestamp")
    sketches = events.daily_user_sketches(rows)
    ranges = spark.createDataFrame([(dt.date(2024, 5, a), dt.date(2024, 5, b)) for a, b in ((5, 5), (6, 7), (1, 31), (1, 31))], "first_day date, last_day date")
    got = sorted(tuple(r) for r in events.distinct_users_by_range(sketches, ranges).collect())
    assert [r[2] for r in got] == [1, 0, 0]
