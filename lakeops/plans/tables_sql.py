"""Check SQL (DuckDB dialect) stating what the versioned-table and correction
jobs return."""

_CORRECTABLE = ("tempAvg", "tempMax", "tempMin", "precipitation", "snowfall", "snowDepth")

CLASSIFIED_CORRECTIONS_SQL = """
WITH keys AS (SELECT DISTINCT decode(station_id) AS s, date FROM readings
              WHERE station_id IS NOT NULL AND date IS NOT NULL)
SELECT c.*, CASE
  WHEN column_name IS NULL OR column_name NOT IN ('tempAvg','tempMax','tempMin','precipitation','snowfall','snowDepth')
    THEN 'bad_column'
  WHEN op IS NULL OR op NOT IN ('add', 'set') THEN 'bad_op'
  WHEN value IS NULL THEN 'missing_value'
  WHEN date IS NULL THEN 'missing_date'
  WHEN NOT EXISTS (SELECT 1 FROM keys k WHERE k.s = c.station_id AND k.date = c.date) THEN 'no_reading'
END AS reason
FROM corrections c
"""

CORRECTIONS_REJECTED_SQL = f"""
SELECT correction_id, reason FROM ({CLASSIFIED_CORRECTIONS_SQL}) WHERE reason IS NOT NULL
"""

CORRECTION_OUTCOME_BY_REQUESTER_SQL = f"""
SELECT requested_by, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE reason IS NULL)::BIGINT AS applied,
       count(reason)::BIGINT AS rejected,
       count(*) FILTER (WHERE reason = 'bad_column')::BIGINT AS bad_column,
       count(*) FILTER (WHERE reason = 'bad_op')::BIGINT AS bad_op,
       count(*) FILTER (WHERE reason = 'missing_value')::BIGINT AS missing_value,
       count(*) FILTER (WHERE reason = 'missing_date')::BIGINT AS missing_date,
       count(*) FILTER (WHERE reason = 'no_reading')::BIGINT AS no_reading
FROM ({CLASSIFIED_CORRECTIONS_SQL}) GROUP BY 1
"""

_CELLS_SQL = f"""
ok AS (SELECT * FROM ({CLASSIFIED_CORRECTIONS_SQL}) WHERE reason IS NULL),
ls AS (SELECT station_id, date, column_name,
              max((requested_at, correction_id)) FILTER (WHERE op = 'set') AS lso,
              arg_max(value, (requested_at, correction_id)) FILTER (WHERE op = 'set') AS set_value
       FROM ok GROUP BY 1, 2, 3),
cell AS (SELECT ls.*, (SELECT sum(o.value) FROM ok o
                       WHERE o.station_id = ls.station_id AND o.date = ls.date
                         AND o.column_name = ls.column_name AND o.op = 'add'
                         AND (ls.lso IS NULL OR (o.requested_at, o.correction_id) > ls.lso)) AS add_sum
         FROM ls)
"""


def _corrected_column(c: str) -> str:
    return (
        f"CAST(CASE WHEN x_{c}.lso IS NOT NULL THEN x_{c}.set_value + coalesce(x_{c}.add_sum, 0) "
        f"WHEN x_{c}.add_sum IS NOT NULL THEN r.{c} + x_{c}.add_sum ELSE r.{c} END AS INTEGER) AS {c}"
    )


def _corrected_join(c: str) -> str:
    return (
        f"LEFT JOIN cell x_{c} ON x_{c}.station_id = decode(r.station_id) AND x_{c}.date = r.date "
        f"AND x_{c}.column_name = '{c}'"
    )


APPLY_CORRECTIONS_SQL = (
    "WITH " + _CELLS_SQL + "\nSELECT r.station_id, r.date, "
    + ", ".join(_corrected_column(c) for c in _CORRECTABLE)
    + ", r.percentDailySun, r.averageWindSpeed, r.maxWindSpeed, r.weatherType, r.location, "
    "r.elevation, r.name, r.loaded_at\nFROM readings r "
    + " ".join(_corrected_join(c) for c in _CORRECTABLE)
)

VERSION_DIFF_SQL = f"""
WITH b AS ({APPLY_CORRECTIONS_SQL}),
net AS (SELECT station_id, date, tempAvg, tempMax, tempMin, precipitation, snowfall, snowDepth,
               percentDailySun, averageWindSpeed, maxWindSpeed, weatherType, location, elevation,
               name, loaded_at, sum(d) AS n
        FROM (SELECT *, -1 AS d FROM readings UNION ALL SELECT *, 1 AS d FROM b)
        GROUP BY ALL HAVING sum(d) <> 0)
SELECT CASE WHEN n > 0 THEN 'added' ELSE 'removed' END AS change,
       station_id, date, tempAvg, tempMax, tempMin, precipitation, snowfall, snowDepth,
       percentDailySun, averageWindSpeed, maxWindSpeed, weatherType, location, elevation, name, loaded_at
FROM net, range(CAST(abs(n) AS BIGINT))
"""

EXTREME_COLD_TEXT_SQL = """
SELECT decode(station_id) AS station_id, date, tempAvg FROM readings WHERE tempAvg <= -820
"""

EXTREME_COLD_CORRECTED_TEXT_SQL = """
SELECT decode(station_id) AS station_id, date,
       CASE WHEN decode(station_id) = 'AYM00089606' AND date = DATE '1997-07-27'
            THEN tempAvg + 10 ELSE tempAvg END AS tempAvg
FROM readings WHERE tempAvg <= -820
"""

COLD_CORRECTION_SQL = f"""
SELECT 1 AS version, * FROM ({EXTREME_COLD_TEXT_SQL})
UNION ALL
SELECT 2 AS version, * FROM ({EXTREME_COLD_CORRECTED_TEXT_SQL})
"""

TABLE_UPDATE_SQL = """
SELECT station_id, date,
       CASE WHEN decode(station_id) = 'AYM00089606' AND date = DATE '1997-07-27'
            THEN tempAvg + 10 ELSE tempAvg END AS tempAvg,
       tempMax, tempMin, precipitation, snowfall, snowDepth, percentDailySun, averageWindSpeed,
       maxWindSpeed, weatherType, location, elevation, name, loaded_at
FROM readings
"""

TABLE_CREATE_OR_REPLACE_SQL = """
SELECT * FROM readings WHERE date BETWEEN DATE '1995-01-01' AND DATE '2024-12-31'
"""

USER_ERASURE_SQL = """
SELECT * FROM app_events WHERE user_id IS NULL OR user_id <> 10000000
"""

TABLE_MAINTENANCE_SQL = """
WITH ends AS (
  SELECT * FROM (VALUES (1, DATE '2000-01-01'), (2, DATE '2005-01-01'), (3, DATE '2010-01-01'),
                        (4, DATE '2015-01-01'), (5, DATE '2020-01-01'), (6, NULL), (7, NULL)) t(version, until))
SELECT version, version >= 5 AS readable,
       CASE WHEN version >= 5 THEN (SELECT count(*) FROM readings WHERE date IS NULL OR until IS NULL OR date < until) END AS rows
FROM ends
"""
