WITH codes AS (
    SELECT state AS state_name, county AS county_name, county_fips, state_fips
    FROM {{county_name_lookup}} WHERE county_fips IS NOT NULL),
spine AS (
    SELECT county_fips, state_fips, year, avg(COLUMNS('^(aqi_.*|pm25|o3|co|no2)$'))
    FROM {{aqi_values}} JOIN codes ON lower(state) = state_name AND lower(county) = county_name
    WHERE year IS NOT NULL GROUP BY 1, 2, 3),
pollution AS (
    SELECT county_fips, year(reading_date) AS year, avg(COLUMNS('^(o3|co|so2|no2)_'))
    FROM {{clean_readings}} JOIN codes ON lower(state) = state_name AND lower(county) = county_name GROUP BY 1, 2),
cardio AS (SELECT code AS county_fips, year, avg(rate) AS cardio_rate FROM {{cardio_values}} GROUP BY 1, 2),
resp AS (
    SELECT lpad(fips, greatest(length(fips), 5)::INT, '0') AS county_fips, year_id AS year, avg(rate) AS resp_rate
    FROM resp_deaths WHERE isfinite(rate) GROUP BY 1, 2)
SELECT * FROM spine
LEFT JOIN pollution USING (county_fips, year)
LEFT JOIN cardio USING (county_fips, year)
LEFT JOIN resp USING (county_fips, year)
