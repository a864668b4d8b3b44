"""Check SQL (DuckDB dialect) stating what the attribute-store jobs return."""

PROFILE_UPSERT_SQL = """
WITH w AS (SELECT u.key, f.field, f.value, u.updated_at, u.update_id
           FROM profile_updates u,
                LATERAL (SELECT unnest(map_keys(u.attrs)) AS field, unnest(map_values(u.attrs)) AS value) f
           WHERE f.value IS NOT NULL),
last_write AS (SELECT key, field, arg_max(value, (updated_at, update_id)) AS value FROM w GROUP BY 1, 2),
stored AS (SELECT p.key, f.field, f.value FROM profiles p,
           LATERAL (SELECT unnest(map_keys(p.attrs)) AS field, unnest(map_values(p.attrs)) AS value) f),
merged AS (SELECT coalesce(l.key, s.key) AS key, coalesce(l.field, s.field) AS field,
                  CASE WHEN l.key IS NOT NULL THEN l.value ELSE s.value END AS value
           FROM last_write l FULL OUTER JOIN stored s ON l.key = s.key AND l.field = s.field),
keys AS (SELECT key FROM profiles UNION SELECT key FROM last_write)
SELECT k.key, coalesce(map_from_entries(list((m.field, m.value)) FILTER (WHERE m.field IS NOT NULL)), MAP {}) AS attrs
FROM keys k LEFT JOIN merged m ON m.key = k.key GROUP BY k.key
"""

PROFILE_LOOKUP_SQL = """
WITH k AS (SELECT DISTINCT 'user:' || CAST(user_id AS VARCHAR) AS key FROM app_events WHERE user_id IS NOT NULL)
SELECT k.key, coalesce(p.attrs, MAP {}) AS attrs FROM k LEFT JOIN profiles p ON p.key = k.key
"""

PROFILE_FLATTEN_SQL = """
SELECT key,
       CASE WHEN regexp_matches(key, '^user:[0-9]+$') THEN TRY_CAST(substr(key, 6) AS BIGINT) END AS user_id,
       attrs['country'] AS country, attrs['segment'] AS segment, attrs['lang'] AS lang,
       CASE WHEN regexp_matches(attrs['signup_date'], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN TRY_CAST(attrs['signup_date'] AS DATE) END AS signup_date
FROM profiles
"""

PROFILE_FIELD_COVERAGE_SQL = """
WITH e AS (SELECT f.field, f.value FROM profiles p,
           LATERAL (SELECT unnest(map_keys(p.attrs)) AS field, unnest(map_values(p.attrs)) AS value) f)
SELECT field, count(*)::BIGINT AS keys_with_field,
       count(*) FILTER (WHERE value IS NOT NULL AND value <> '')::BIGINT AS non_empty,
       count(DISTINCT value)::BIGINT AS distinct_values
FROM e GROUP BY 1
"""

PROFILE_HISTORY_SQL = """
WITH w AS (SELECT u.key, f.field, f.value, u.updated_at, u.update_id
           FROM profile_updates u,
                LATERAL (SELECT unnest(map_keys(u.attrs)) AS field, unnest(map_values(u.attrs)) AS value) f
           WHERE f.value IS NOT NULL),
s AS (SELECT *, lag(value) OVER (PARTITION BY key, field ORDER BY updated_at, update_id) AS prev FROM w),
starts AS (SELECT * FROM s WHERE prev IS NULL OR prev <> value)
SELECT key, field, value, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY key, field ORDER BY updated_at, update_id) AS valid_to
FROM starts
"""

PROFILE_CHANGES_SQL = f"""
WITH after AS ({PROFILE_UPSERT_SQL}),
a AS (SELECT x.key, f.field, f.value FROM after x,
      LATERAL (SELECT unnest(map_keys(x.attrs)) AS field, unnest(map_values(x.attrs)) AS value) f),
b AS (SELECT p.key, f.field, f.value FROM profiles p,
      LATERAL (SELECT unnest(map_keys(p.attrs)) AS field, unnest(map_values(p.attrs)) AS value) f)
SELECT a.key, a.field, b.value AS old_value, a.value AS new_value
FROM a LEFT JOIN b ON a.key = b.key AND a.field = b.field
WHERE b.key IS NULL OR b.value IS DISTINCT FROM a.value
"""

PURCHASE_HISTORY_TO_PROFILES_SQL = """
WITH h AS (
  SELECT 'user:' || user_id AS key,
         MAP {'purchases': count(DISTINCT event_id)::VARCHAR, 'first_purchase': min(event_time)::DATE::VARCHAR,
              'last_purchase': max(event_time)::DATE::VARCHAR} AS written
  FROM app_events WHERE user_id IS NOT NULL AND event_type = 'purchase' GROUP BY user_id)
SELECT coalesce(p.key, h.key) AS key,
       CASE WHEN h.key IS NULL THEN p.attrs WHEN p.key IS NULL THEN h.written ELSE map_concat(p.attrs, h.written) END AS attrs
FROM profiles p FULL JOIN h ON h.key = p.key
"""
