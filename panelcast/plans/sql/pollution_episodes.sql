WITH high AS (
    SELECT site_id, replace(name, '_aqi', '') AS gas, reading_date, max(aqi) AS aqi
    FROM {{site_readings}} UNPIVOT (aqi FOR name IN (o3_aqi, co_aqi, so2_aqi, no2_aqi))
    GROUP BY ALL HAVING max(aqi) > 50),
marked AS (
    SELECT *, coalesce(reading_date - lag(reading_date) OVER days > 14, true) AS opens
    FROM high WINDOW days AS (PARTITION BY site_id, gas ORDER BY reading_date))
SELECT site_id, gas, min(reading_date) AS start_date, max(reading_date) AS end_date, count(*) AS high_days,
       max(aqi) AS peak_aqi, first(reading_date ORDER BY aqi DESC, reading_date) AS peak_date
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY site_id, gas ORDER BY reading_date) AS episode FROM marked)
GROUP BY site_id, gas, episode
