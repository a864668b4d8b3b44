"""Check SQL (DuckDB dialect) stating what the event jobs return.

Dates are taken in UTC (``timezone('UTC', ts)``). Tests run these over views named
after the tables and compare them with the jobs as multisets.
"""

DAILY_USER_ACTIVITY_SQL = """
SELECT user_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date,
       count(*)::BIGINT AS events, count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
       sum(amount) AS amount_sum, min(event_time) AS first_event, max(event_time) AS last_event
FROM app_events WHERE user_id IS NOT NULL GROUP BY 1, 2
"""

TOP_SPENDERS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY net_amount DESC, user_id)::INT AS rank, user_id, net_amount
  FROM (SELECT user_id, sum(amount) AS net_amount FROM app_events
        WHERE user_id IS NOT NULL AND amount IS NOT NULL GROUP BY 1))
WHERE rank <= 10
"""

USER_SESSIONS_SQL = """
WITH e AS (SELECT user_id, event_time, amount,
                  lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS prev
           FROM app_events WHERE user_id IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid
      FROM e)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*)::BIGINT AS events, sum(amount) AS amount_sum
FROM s GROUP BY user_id, sid
"""

MONTHLY_COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT user_id, date_trunc('month', timezone('UTC', event_time))::DATE AS month
           FROM app_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, datediff('month', cohort_month, month)::INT AS months_since, cohort_size,
       count(*) AS active_users, count(*) / cohort_size AS retention
FROM m JOIN c USING (user_id) JOIN s USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""

DAILY_REVENUE_BY_CURRENCY_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, currency,
       coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0) AS purchases,
       coalesce(sum(amount) FILTER (WHERE event_type = 'refund'), 0) AS refunds,
       coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0)
         + coalesce(sum(amount) FILTER (WHERE event_type = 'refund'), 0) AS net
FROM app_events GROUP BY 1, 2
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date,
                  trunc((epoch_us(ingested_at) - epoch_us(event_time)) / 1000000)::BIGINT AS delay
           FROM app_events)
SELECT event_date, count(*)::BIGINT AS rows, count(*) FILTER (WHERE delay > 3600)::BIGINT AS late_rows,
       max(delay)::BIGINT AS max_delay_s,
       (count(*) FILTER (WHERE delay > 3600))::DOUBLE / count(*) AS p_late
FROM d GROUP BY 1
"""

FIRST_PURCHASE_PER_USER_SQL = """
SELECT user_id, event_id, event_time, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS k
  FROM app_events WHERE user_id IS NOT NULL AND event_type = 'purchase')
WHERE k = 1
"""

SPEND_DECILES_SQL = """
SELECT user_id, net_amount, ntile(10) OVER (ORDER BY net_amount, user_id)::INT AS decile
FROM (SELECT user_id, sum(amount) AS net_amount FROM app_events
      WHERE user_id IS NOT NULL AND amount IS NOT NULL GROUP BY 1)
"""

EVENT_TYPE_FUNNEL_SQL = """
WITH u AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, user_id,
                  max(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END) AS v,
                  max(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) AS a,
                  max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS p
           FROM app_events WHERE user_id IS NOT NULL GROUP BY 1, 2)
SELECT event_date, sum(v)::BIGINT AS viewers, sum(a)::BIGINT AS adders, sum(p)::BIGINT AS buyers,
       count(*) FILTER (WHERE v = 1 AND a = 1 AND p = 1)::BIGINT AS full_funnel
FROM u GROUP BY 1
"""

EVENTS_UNKNOWN_USERS_SQL = """
SELECT user_id, count(*)::BIGINT AS events, sum(amount) AS amount_sum
FROM app_events e
WHERE user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM profiles p WHERE p.key = 'user:' || CAST(e.user_id AS VARCHAR))
GROUP BY 1
"""

BUSIEST_USERS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY events DESC, user_id)::INT AS rank, user_id, events,
         events / (SELECT count(*) FROM app_events)::DOUBLE AS share
  FROM (SELECT user_id, count(*)::BIGINT AS events FROM app_events
        WHERE user_id IS NOT NULL GROUP BY 1))
WHERE rank <= 20
"""

ENRICH_EVENTS_SQL = """
SELECT e.event_id, e.user_id, e.amount, p.attrs['country'] AS country, p.attrs['segment'] AS segment
FROM app_events e LEFT JOIN profiles p ON p.key = 'user:' || CAST(e.user_id AS VARCHAR)
"""

REFUND_RATIO_BY_SEGMENT_SQL = """
WITH e AS (SELECT e.event_type, e.amount, p.attrs['segment'] AS segment
           FROM app_events e LEFT JOIN profiles p ON p.key = 'user:' || CAST(e.user_id AS VARCHAR))
SELECT segment,
       coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0) AS purchase_amount,
       coalesce(sum(abs(amount)) FILTER (WHERE event_type = 'refund'), 0) AS refund_amount,
       CASE WHEN coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0) = 0 THEN NULL
            ELSE coalesce(sum(abs(amount)) FILTER (WHERE event_type = 'refund'), 0)
                 / sum(amount) FILTER (WHERE event_type = 'purchase') END AS refund_ratio
FROM e GROUP BY 1
"""

REVENUE_BY_COUNTRY_SEGMENT_SQL = """
WITH e AS (SELECT e.user_id, e.amount, p.attrs['country'] AS country, p.attrs['segment'] AS segment
           FROM app_events e LEFT JOIN profiles p ON p.key = 'user:' || CAST(e.user_id AS VARCHAR))
SELECT country, segment, count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS users,
       sum(amount) AS amount_sum
FROM e GROUP BY 1, 2
"""

EVENTS_FIRST_ARRIVAL_KEYS_SQL = """
SELECT event_id, min(ingested_at) AS ingested_at FROM app_events GROUP BY 1
"""

ENRICH_EVENTS_AS_OF_SQL = """
WITH w AS (SELECT u.key, f.field, f.value, u.updated_at, u.update_id
           FROM profile_updates u,
                LATERAL (SELECT unnest(map_keys(u.attrs)) AS field, unnest(map_values(u.attrs)) AS value) f
           WHERE f.value IS NOT NULL AND f.field IN ('country', 'segment')),
e AS (SELECT *, 'user:' || CAST(user_id AS VARCHAR) AS k FROM app_events)
SELECT e.event_id, e.user_id, e.event_time, e.amount,
  coalesce((SELECT w.value FROM w WHERE w.key = e.k AND w.field = 'country' AND w.updated_at <= e.event_time
            ORDER BY w.updated_at DESC, w.update_id DESC LIMIT 1), p.attrs['country']) AS country,
  coalesce((SELECT w.value FROM w WHERE w.key = e.k AND w.field = 'segment' AND w.updated_at <= e.event_time
            ORDER BY w.updated_at DESC, w.update_id DESC LIMIT 1), p.attrs['segment']) AS segment
FROM e LEFT JOIN profiles p ON p.key = e.k
"""

HOURLY_REVENUE_BY_CURRENCY_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end,
       currency, count(*)::BIGINT AS events, sum(amount) AS amount_sum
FROM app_events GROUP BY 1, 2, 3
"""

ABANDONED_CARTS_SQL = """
WITH a AS (
  SELECT DISTINCT event_id, user_id, event_time FROM app_events
  WHERE event_type = 'add_to_cart' AND user_id IS NOT NULL
    AND event_time <= (SELECT max(event_time) FROM app_events) - INTERVAL 24 HOUR),
done AS (
  SELECT DISTINCT a.event_id, a.user_id, a.event_time FROM a JOIN app_events p
  ON p.user_id = a.user_id AND p.event_type = 'purchase'
    AND p.event_time >= a.event_time AND p.event_time <= a.event_time + INTERVAL 24 HOUR)
SELECT o.event_id, o.user_id, o.event_time, s.attrs['country'] AS country, s.attrs['segment'] AS segment
FROM (SELECT * FROM a EXCEPT SELECT * FROM done) o LEFT JOIN profiles s ON s.key = 'user:' || CAST(o.user_id AS VARCHAR)
"""
