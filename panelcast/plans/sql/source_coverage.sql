WITH covered AS (
    SELECT state_fips, year, spine.state IS NOT NULL AS in_spine, coalesce(n_readings, 0) AS n_readings,
           coalesce(cardio.n_values, 0) AS cardio_values, coalesce(resp.n_values, 0) AS resp_values
    FROM {{aqi_state_year}} spine
    FULL JOIN {{pollution_state_year}} pollution USING (state_fips, year)
    FULL JOIN {{cardio_state_year}} cardio USING (state_fips, year)
    FULL JOIN (SELECT code AS state_fips, year, n_values FROM {{resp_code_year}}) resp USING (state_fips, year))
SELECT *, CASE WHEN NOT in_spine THEN 'lost'
               WHEN n_readings > 0 AND cardio_values > 0 AND resp_values > 0 THEN 'complete' ELSE 'gaps' END AS status
FROM covered WHERE state_fips IN (SELECT state_fips FROM states)
