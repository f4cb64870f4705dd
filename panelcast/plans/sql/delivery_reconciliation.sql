-- A merge that is given only one side keeps that side's winners.
WITH landed AS (
    WITH aqi_file_lines AS (FROM main.aqi_file_lines LIMIT 0)
    FROM {{county_aqi_upsert}}
    UNPIVOT INCLUDE NULLS (value FOR measure IN (median_aqi, days_with_aqi, pm25, ozone, co, no2))),
delivered AS (
    WITH county_aqi AS (FROM main.county_aqi LIMIT 0)
    FROM {{county_aqi_upsert}}
    UNPIVOT INCLUDE NULLS (value FOR measure IN (median_aqi, days_with_aqi, pm25, ozone, co, no2)))
SELECT state, county, year, measure, landed.value AS landed_value, delivered.value AS delivered_value,
       CASE WHEN landed_value IS NULL THEN 'added' WHEN delivered_value IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       CASE WHEN delivered.action IS NULL THEN 'landed' WHEN landed.action IS NULL THEN 'delivered'
            ELSE 'both' END AS key_in
FROM landed FULL JOIN delivered USING (state, county, year, measure)
WHERE landed_value IS DISTINCT FROM delivered_value
