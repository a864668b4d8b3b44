"""Check SQL (DuckDB dialect) stating what the weather jobs return.

Each constant computes the same rows as the job of the same name, over views named
after the tables. Tests run both and compare them as multisets.
"""

RAIN_DAYS_SQL = """
SELECT count(*)::BIGINT AS rain_days
FROM readings
WHERE station_id = encode('ASM00094998')
  AND date IN (DATE '2022-07-30', DATE '2022-07-31', DATE '2022-08-01', DATE '2022-08-02')
  AND precipitation > 0
"""

STATION_READINGS_SQL = """
SELECT date, decode(station_id) AS station_id, tempAvg, precipitation
FROM readings
WHERE station_id = encode('ASM00094998')
  AND date IN (DATE '2022-07-30', DATE '2022-07-31', DATE '2022-08-01', DATE '2022-08-02')
"""

EXTREME_COLD_SQL = """
SELECT station_id, date, tempAvg FROM readings WHERE tempAvg <= -820
"""

DATASET_PROFILE_SQL = """
SELECT ['station_id','date','tempAvg','tempMax','tempMin','precipitation','snowfall',
        'snowDepth','percentDailySun','averageWindSpeed','maxWindSpeed','weatherType',
        'location','elevation','name','loaded_at'] AS columns,
       16 AS column_count, count(*)::BIGINT AS row_count,
       min(date) AS min_date, max(date) AS max_date
FROM readings
"""

RAIN_DAYS_BY_STATION_SQL = """
SELECT decode(station_id) AS station_id, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE precipitation > 0)::BIGINT AS rainy_rows,
       count(DISTINCT date) FILTER (WHERE precipitation > 0)::BIGINT AS rainy_dates
FROM readings
WHERE station_id IS NOT NULL AND date BETWEEN DATE '1995-01-01' AND DATE '2024-12-31'
GROUP BY 1
"""

MONTHLY_STATION_CLIMATE_SQL = """
SELECT decode(station_id) AS station_id, year(date)::INT AS year, month(date)::INT AS month,
       count(*)::BIGINT AS rows, avg(tempAvg) AS avg_temp, min(tempMin) AS min_temp,
       max(tempMax) AS max_temp, sum(precipitation)::BIGINT AS total_precip,
       count(*) FILTER (WHERE precipitation > 0)::BIGINT AS rainy_rows
FROM readings WHERE station_id IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2, 3
"""

STATION_EXTREMES_SQL = """
WITH r AS (SELECT decode(station_id) AS s, date, tempMin, tempMax FROM readings
           WHERE station_id IS NOT NULL AND date IS NOT NULL),
mn AS (SELECT s, min(tempMin) AS v FROM r GROUP BY s),
mx AS (SELECT s, max(tempMax) AS v FROM r GROUP BY s),
st AS (SELECT DISTINCT s FROM r)
SELECT st.s AS station_id, mn.v AS min_temp,
       (SELECT min(date) FROM r WHERE r.s = st.s AND r.tempMin = mn.v) AS min_date,
       mx.v AS max_temp,
       (SELECT min(date) FROM r WHERE r.s = st.s AND r.tempMax = mx.v) AS max_date
FROM st JOIN mn ON mn.s = st.s JOIN mx ON mx.s = st.s
"""

COUNTRY_DAILY_PRECIP_SQL = """
WITH d AS (SELECT decode(station_id) AS s, date, max(precipitation) AS p FROM readings
           WHERE station_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2)
SELECT substr(s, 1, 2) AS country, date, count(*)::BIGINT AS stations,
       count(*) FILTER (WHERE p > 0)::BIGINT AS rainy_stations, sum(p)::BIGINT AS total_precip
FROM d WHERE p IS NOT NULL GROUP BY 1, 2
"""

ROLLING_PRECIP_7D_SQL = """
WITH d AS (SELECT decode(station_id) AS s, date, max(precipitation) AS p FROM readings
           WHERE station_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2)
SELECT a.s AS station_id, a.date, sum(b.p)::BIGINT AS precip_7d, count(b.p)::INT AS days_reported
FROM d a JOIN d b ON a.s = b.s AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY 1, 2
"""

LONGEST_DRY_SPELL_SQL = """
WITH d AS (SELECT decode(station_id) AS s, date, max(precipitation) AS p FROM readings
           WHERE station_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2),
dry AS (SELECT s, date, date - (row_number() OVER (PARTITION BY s ORDER BY date))::INT AS g
        FROM d WHERE p = 0),
r AS (SELECT s, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days
      FROM dry GROUP BY s, g)
SELECT s AS station_id, start_date, end_date, days FROM (
  SELECT *, row_number() OVER (PARTITION BY s ORDER BY days DESC, start_date) AS k FROM r)
WHERE k = 1
"""

HEAT_WAVE_RUNS_SQL = """
WITH d AS (SELECT decode(station_id) AS s, date, max(tempMax) AS t FROM readings
           WHERE station_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2),
hot AS (SELECT s, date, t, date - (row_number() OVER (PARTITION BY s ORDER BY date))::INT AS g
        FROM d WHERE t >= 300)
SELECT s AS station_id, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days,
       max(t) AS peak_temp
FROM hot GROUP BY s, g HAVING count(*) >= 3
"""

TEMPERATURE_ANOMALY_SQL = """
WITH r AS (SELECT decode(station_id) AS s, date, tempAvg, month(date) AS m FROM readings
           WHERE station_id IS NOT NULL AND date IS NOT NULL),
c AS (SELECT s, m, avg(tempAvg) AS climate_mean FROM r GROUP BY 1, 2)
SELECT r.s AS station_id, r.date, r.tempAvg, c.climate_mean, r.tempAvg - c.climate_mean AS anomaly
FROM r JOIN c ON r.s = c.s AND r.m = c.m WHERE r.tempAvg IS NOT NULL
"""

STATION_COVERAGE_SQL = """
SELECT decode(station_id) AS station_id, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date)::BIGINT AS days_reported,
       (max(date) - min(date) + 1 - count(DISTINCT date))::BIGINT AS days_missing,
       count(*)::BIGINT AS rows, (count(*) - count(DISTINCT date))::BIGINT AS surplus_rows
FROM readings WHERE station_id IS NOT NULL AND date IS NOT NULL GROUP BY 1
"""

GAP_DATES_SQL = """
WITH r AS (SELECT DISTINCT decode(station_id) AS s, date FROM readings
           WHERE station_id IS NOT NULL AND date IS NOT NULL),
p AS (SELECT s, min(date) AS a, max(date) AS b FROM r GROUP BY s),
cal AS (SELECT s, unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE AS date FROM p)
SELECT cal.s AS station_id, cal.date FROM cal
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.s = cal.s AND r.date = cal.date)
"""

COLUMN_NULL_PROFILE_SQL = """
SELECT column_name, (n - nn)::BIGINT AS nulls, nn::BIGINT AS non_nulls FROM (
  SELECT count(*) AS n,
    count(station_id) AS station_id, count(date) AS date, count(tempAvg) AS tempAvg,
    count(tempMax) AS tempMax, count(tempMin) AS tempMin, count(precipitation) AS precipitation,
    count(snowfall) AS snowfall, count(snowDepth) AS snowDepth,
    count(percentDailySun) AS percentDailySun, count(averageWindSpeed) AS averageWindSpeed,
    count(maxWindSpeed) AS maxWindSpeed, count(weatherType) AS weatherType,
    count(location) AS location, count(elevation) AS elevation, count(name) AS name,
    count(loaded_at) AS loaded_at
  FROM readings)
UNPIVOT (nn FOR column_name IN (station_id, date, tempAvg, tempMax, tempMin, precipitation,
  snowfall, snowDepth, percentDailySun, averageWindSpeed, maxWindSpeed, weatherType, location,
  elevation, name, loaded_at))
"""

YEARLY_STATION_SUMMARY_SQL = """
WITH y AS (SELECT decode(station_id) AS s, year(date)::INT AS year, avg(tempAvg) AS avg_temp,
                  sum(precipitation)::BIGINT AS total_precip
           FROM readings WHERE station_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2)
SELECT a.s AS station_id, a.year, a.avg_temp, a.total_precip, b.avg_temp AS prev_avg_temp,
       a.avg_temp - b.avg_temp AS temp_change
FROM y a LEFT JOIN y b ON a.s = b.s AND b.year = a.year - 1
"""

FROST_DAYS_PER_YEAR_SQL = """
SELECT decode(station_id) AS station_id, year(date)::INT AS year,
       count(DISTINCT date)::BIGINT AS days,
       count(DISTINCT date) FILTER (WHERE tempMin < 0)::BIGINT AS frost_days,
       count(DISTINCT date) FILTER (WHERE tempMax < 0)::BIGINT AS ice_days
FROM readings WHERE station_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
"""

SNOW_SEASON_BOUNDS_SQL = """
SELECT decode(station_id) AS station_id,
       (year(date) - CASE WHEN month(date) < 7 THEN 1 ELSE 0 END)::INT AS season,
       min(date) AS first_snow, max(date) AS last_snow, count(DISTINCT date)::BIGINT AS snow_days
FROM readings WHERE station_id IS NOT NULL AND date IS NOT NULL AND snowfall > 0 GROUP BY 1, 2
"""

TEMP_BY_ELEVATION_BAND_SQL = """
SELECT (floor(elevation / 500) * 500)::INT AS band_m,
       count(DISTINCT decode(station_id))::BIGINT AS stations, count(*)::BIGINT AS rows,
       avg(tempAvg) AS avg_temp
FROM readings WHERE elevation IS NOT NULL GROUP BY 1
"""

CONFLICTING_REVISIONS_SQL = """
SELECT decode(station_id) AS station_id, date,
       count(DISTINCT (tempAvg, tempMax, tempMin, precipitation))::BIGINT AS versions,
       count(*)::BIGINT AS rows, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM readings WHERE station_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
HAVING count(DISTINCT (tempAvg, tempMax, tempMin, precipitation)) >= 2
"""

COLD_COUNTS_BY_COUNTRY_DECADE_SQL = """
SELECT substr(decode(station_id), 1, 2) AS country, (floor(year(date) / 10) * 10)::INT AS decade,
       count(*)::BIGINT AS cold_rows, count(DISTINCT decode(station_id))::BIGINT AS stations,
       min(tempAvg) AS coldest
FROM readings WHERE station_id IS NOT NULL AND date IS NOT NULL AND tempAvg <= -820
GROUP BY 1, 2
"""

READINGS_DEDUP_KEYS_SQL = """
SELECT station_id, date, max(loaded_at) AS loaded_at FROM readings
WHERE station_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
"""

QUARANTINE_REASON_SQL = """
SELECT *, CASE
  WHEN station_id IS NULL OR date IS NULL THEN 'missing_key'
  WHEN regexp_matches(decode(station_id), '^\\s|\\s$') THEN 'padded_station_id'
  WHEN tempMin > tempMax THEN 'min_above_max'
  WHEN precipitation < 0 THEN 'negative_precipitation'
  WHEN percentDailySun < 0 OR percentDailySun > 100 THEN 'sun_out_of_range'
END AS reason
FROM readings
"""

COLDEST_READINGS_TOP10_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY tempAvg, decode(station_id) NULLS LAST, date NULLS LAST)::INT AS rank,
         decode(station_id) AS station_id, date, tempAvg
  FROM readings WHERE tempAvg IS NOT NULL)
WHERE rank <= 10
"""

STATION_TEMPERATURE_TREND_SQL = """
WITH m AS (
  SELECT CAST(station_id AS VARCHAR) AS station_id, month(date) AS month, year(date) AS year, avg(tempAvg) AS mean
  FROM readings WHERE station_id IS NOT NULL AND date IS NOT NULL AND tempAvg IS NOT NULL GROUP BY 1, 2, 3),
s AS (
  SELECT a.station_id, (b.mean - a.mean) / (b.year - a.year) AS slope
  FROM m a JOIN m b ON a.station_id = b.station_id AND a.month = b.month AND a.year < b.year),
t AS (SELECT station_id, count(*) AS slopes, median(slope) AS slope FROM s GROUP BY 1),
n AS (SELECT station_id, count(*) AS months FROM m GROUP BY 1)
SELECT n.station_id, n.months, coalesce(t.slopes, 0) AS slopes, 10 * t.slope AS trend_per_decade
FROM n LEFT JOIN t ON t.station_id = n.station_id
"""
