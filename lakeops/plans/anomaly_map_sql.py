"""Check SQL (DuckDB dialect) stating what the anomaly map holds."""

MONTHLY_ANOMALY_MAP_SQL = """
WITH monthly AS (
  SELECT CAST(station_id AS VARCHAR) AS station_id, date_trunc('month', date)::DATE AS month, avg(tempAvg) AS mean
  FROM readings WHERE date IS NOT NULL AND tempAvg IS NOT NULL GROUP BY 1, 2),
anomalies AS (
  SELECT station_id, month, mean - avg(mean) OVER (PARTITION BY station_id, month(month)) AS anomaly FROM monthly),
cells AS (
  SELECT la.x::INT AS latitude, lo.x::INT AS longitude FROM range(-89, 90, 2) la(x), range(-179, 180, 2) lo(x)),
near AS (
  SELECT s.station_id, c.latitude, c.longitude, 2 * 6371.0 * asin(least(1.0, sqrt(
    pow(sin(radians(c.latitude - s.latitude) / 2), 2)
    + cos(radians(s.latitude)) * cos(radians(c.latitude)) * pow(sin(radians(c.longitude - s.longitude) / 2), 2)))) AS km
  FROM (SELECT DISTINCT station_id, latitude, longitude FROM stations) s, cells c)
SELECT a.month, n.latitude, n.longitude, count(*) AS stations,
       sum((1 - n.km / 1200) * a.anomaly) / sum(1 - n.km / 1200) AS anomaly
FROM anomalies a JOIN near n ON n.station_id = a.station_id AND n.km < 1200
GROUP BY 1, 2, 3
"""
