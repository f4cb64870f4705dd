WITH placed AS (
    SELECT coalesce(states.state_fips, 'unknown') AS state_code, coalesce(county_fips, 'unknown') AS county_code,
           year(reading_date) AS year, site_id, reading_date, greatest(o3_aqi, co_aqi, so2_aqi, no2_aqi) AS aqi
    FROM {{clean_readings}} readings LEFT JOIN states ON lower(readings.state) = state_name
    LEFT JOIN {{county_name_lookup}} lookup
        ON lower(readings.state) = lookup.state AND lower(readings.county) = lookup.county
    WHERE reading_date IS NOT NULL AND aqi IS NOT NULL)
SELECT level, if(level = 'nation', 'all', state_code) AS state_fips,
       if(level = 'county', county_code, 'all') AS county_fips, year, count(DISTINCT site_id) AS n_sites,
       count(DISTINCT reading_date) AS monitored_days,
       count(DISTINCT reading_date) FILTER (aqi > 100) AS unhealthy_days, max(aqi) AS max_aqi
FROM (SELECT *, unnest(['county', 'state', 'nation']) AS level FROM placed) GROUP BY ALL
