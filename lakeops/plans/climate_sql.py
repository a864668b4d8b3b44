"""Check SQL (DuckDB dialect) stating what the climate jobs return."""

STATION_BREAKS_SQL = """
WITH monthly AS (
  SELECT CAST(station_id AS VARCHAR) AS station_id, date_trunc('month', date)::DATE AS month, avg(tempAvg) AS mean
  FROM readings WHERE date IS NOT NULL AND tempAvg IS NOT NULL
    AND CAST(station_id AS VARCHAR) IN (SELECT station_id FROM stations) GROUP BY 1, 2),
anomalies AS (
  SELECT station_id, month, mean - avg(mean) OVER (PARTITION BY station_id, month(month)) AS anomaly FROM monthly),
pairs AS (
  SELECT a.station_id, b.station_id AS other FROM stations a JOIN stations b
  ON a.station_id <> b.station_id AND 2 * 6371.0 * asin(least(1.0, sqrt(
    pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 500),
near AS (
  SELECT p.station_id, n.month, avg(n.anomaly) AS anomaly
  FROM pairs p JOIN anomalies n ON n.station_id = p.other GROUP BY 1, 2),
series AS (
  SELECT a.station_id, a.month, a.anomaly - n.anomaly AS x,
         row_number() OVER (PARTITION BY a.station_id ORDER BY a.month) AS i
  FROM anomalies a JOIN near n ON n.station_id = a.station_id AND n.month = a.month),
totals AS (
  SELECT station_id, count(*) AS n, avg(x) AS mean, stddev_pop(x) AS sd, max(x) - min(x) AS spread FROM series GROUP BY 1),
cuts AS (
  SELECT k.station_id, k.i AS k, avg(s.x) FILTER (WHERE s.i <= k.i) AS first, avg(s.x) FILTER (WHERE s.i > k.i) AS second,
         min(s.month) FILTER (WHERE s.i > k.i) AS break_month
  FROM series k JOIN series s ON s.station_id = k.station_id GROUP BY 1, 2),
tests AS (
  SELECT c.station_id, c.break_month, c.second - c.first AS shift,
         c.k * pow((c.first - t.mean) / t.sd, 2) + (t.n - c.k) * pow((c.second - t.mean) / t.sd, 2) AS statistic
  FROM cuts c JOIN totals t ON t.station_id = c.station_id WHERE c.k < t.n AND t.n >= 24 AND t.spread > 1e-9),
best AS (
  SELECT * FROM tests QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY statistic DESC) = 1)
SELECT s.station_id, coalesce(t.n, 0) AS months, b.statistic, b.break_month, b.shift
FROM stations s LEFT JOIN totals t ON t.station_id = s.station_id LEFT JOIN best b ON b.station_id = s.station_id
"""
