WITH pairs AS (
    SELECT lower(state) AS state, lower(county) AS county,
           count(*) FILTER (in_aqi) AS aqi_rows, count(*) FILTER (NOT in_aqi) AS reading_rows
    FROM (SELECT state, county, true AS in_aqi FROM county_aqi
          UNION ALL SELECT state, county, false FROM pollution_readings)
    WHERE state IS NOT NULL AND county IS NOT NULL GROUP BY 1, 2)
SELECT state, pairs.county, states.state_fips, max(county_fips) AS county_fips, count(county_fips) AS n_matches,
       aqi_rows, reading_rows
FROM pairs LEFT JOIN states ON state = state_name
LEFT JOIN counties ON counties.state_fips = states.state_fips AND lower(counties.county) = pairs.county
GROUP BY ALL
