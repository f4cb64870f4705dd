WITH observed AS (
    SELECT spine.*, pollution.* EXCLUDE (state_fips, year, n_readings), cardio_rate, resp_rate
    FROM {{aqi_state_year}} spine
    LEFT JOIN {{pollution_state_year}} pollution USING (state_fips, year)
    LEFT JOIN {{cardio_state_year}} cardio USING (state_fips, year)
    LEFT JOIN (SELECT code AS state_fips, year, resp_rate FROM {{resp_code_year}}) resp USING (state_fips, year)
    WHERE state_abbr IS NOT NULL AND spine.state_fips <> '00')
SELECT state_fips, state_abbr, state, year,
       coalesce(last_value(COLUMNS(* EXCLUDE (state_fips, state_abbr, state, year)) IGNORE NULLS) OVER up,
                last_value(COLUMNS(* EXCLUDE (state_fips, state_abbr, state, year)) IGNORE NULLS) OVER down)
FROM observed
WINDOW up AS (PARTITION BY state_fips ORDER BY year), down AS (PARTITION BY state_fips ORDER BY year DESC)
