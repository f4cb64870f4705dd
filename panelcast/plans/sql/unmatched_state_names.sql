SELECT source, state, count(*) AS n_rows, state_fips AS fips_if_trimmed
FROM (SELECT 'county_aqi' AS source, state FROM county_aqi
      UNION ALL SELECT 'pollution_readings', state FROM pollution_readings)
LEFT JOIN states ON state_name = trim(lower(state), ' ')
WHERE state IS NOT NULL AND lower(state) NOT IN (SELECT state_name FROM states) GROUP BY ALL
