"""Check SQL (DuckDB dialect) stating what the station jobs return.

The neighbour queries compare all pairs, which is fine for a check over test
data; the jobs themselves never do.
"""

_HAVERSINE = """2 * 6371.0 * asin(least(1.0, sqrt(
    pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
      * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2))))"""

STATION_NEAREST_NEIGHBOUR_SQL = f"""
SELECT station_id, neighbour_id, distance_km FROM (
  SELECT a.station_id, b.station_id AS neighbour_id, {_HAVERSINE} AS distance_km,
         row_number() OVER (PARTITION BY a.station_id ORDER BY {_HAVERSINE}, b.station_id) AS k
  FROM stations a JOIN stations b ON a.station_id <> b.station_id)
WHERE k = 1
"""

STATION_NEIGHBOUR_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS (
  SELECT a.station_id AS src, b.station_id AS dst FROM stations a JOIN stations b
  ON a.station_id <> b.station_id AND {_HAVERSINE} <= 100.0),
reach(src, dst) AS (
  SELECT station_id, station_id FROM stations
  UNION
  SELECT reach.src, e.dst FROM reach JOIN e ON e.src = reach.dst),
comp AS (SELECT src AS station_id, min(dst) AS component_id FROM reach GROUP BY 1)
SELECT station_id, component_id, count(*) OVER (PARTITION BY component_id)::BIGINT AS size FROM comp
"""

STATION_INVENTORY_MISMATCH_SQL = """
WITH r AS (SELECT decode(station_id) AS s, count(*)::BIGINT AS n FROM readings
           WHERE station_id IS NOT NULL GROUP BY 1)
SELECT s AS station_id, 'not_in_inventory' AS issue, n AS rows FROM r
WHERE s NOT IN (SELECT station_id FROM stations)
UNION ALL
SELECT station_id, 'no_readings', 0::BIGINT FROM stations WHERE station_id NOT IN (SELECT s FROM r)
"""

ENRICH_READINGS_WITH_STATIONS_SQL = """
SELECT decode(r.station_id) AS station_id, r.date, r.tempAvg, r.precipitation, s.country_code,
       s.name AS inventory_name, s.elevation AS inventory_elevation
FROM readings r LEFT JOIN stations s ON s.station_id = decode(r.station_id)
"""

READINGS_NEIGHBOUR_CHECK_SQL = """
WITH latest AS (
  SELECT CAST(station_id AS VARCHAR) AS station_id, date, tempAvg,
         row_number() OVER (PARTITION BY station_id, date ORDER BY loaded_at DESC, tempAvg DESC) AS n
  FROM readings WHERE station_id IS NOT NULL AND date IS NOT NULL AND tempAvg IS NOT NULL),
v AS (SELECT station_id, date, tempAvg FROM latest WHERE n = 1 AND station_id IN (SELECT station_id FROM stations)),
places AS (SELECT DISTINCT station_id, latitude, longitude FROM stations),
pairs AS (
  SELECT a.station_id, b.station_id AS other FROM places a JOIN places b
  ON a.station_id <> b.station_id AND 2 * 6371.0 * asin(least(1.0, sqrt(
    pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 100),
near AS (
  SELECT p.other AS station_id, v.date, v.tempAvg FROM v JOIN pairs p ON p.station_id = v.station_id),
medians AS (SELECT station_id, date, count(*) AS neighbours, median(tempAvg) AS m FROM near GROUP BY 1, 2)
SELECT v.station_id, v.date, v.tempAvg AS temp_avg, coalesce(m.neighbours, 0) AS neighbours,
       m.m AS neighbour_median, v.tempAvg - m.m AS difference
FROM v LEFT JOIN medians m ON m.station_id = v.station_id AND m.date = v.date
"""
