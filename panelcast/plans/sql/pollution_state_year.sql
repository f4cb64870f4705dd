SELECT state_fips, year(reading_date) AS year, count(*) AS n_readings, avg(COLUMNS('^(o3|co|so2|no2)_'))
FROM {{clean_readings}}
JOIN (SELECT DISTINCT state AS name, state_fips FROM {{aqi_state_year}}) ON lower(state) = name
WHERE reading_date IS NOT NULL GROUP BY 1, 2
