WITH flags AS (
    SELECT 'county_aqi' AS source, state IS NOT NULL AND year IS NOT NULL AS keyed,
           lower(state) IN (SELECT state_name FROM states) AS known
    FROM county_aqi
    UNION ALL
    SELECT 'pollution_readings', state IS NOT NULL AND reading_date IS NOT NULL,
           lower(state) IN (SELECT state_name FROM states)
    FROM {{clean_readings}}
    UNION ALL
    SELECT 'cardio_deaths', code IS NOT NULL AND year IS NOT NULL, state_fips IN (SELECT state_fips FROM states)
    FROM {{cardio_values}}
    UNION ALL
    SELECT 'resp_deaths', fips IS NOT NULL AND year_id IS NOT NULL,
           lpad(fips, greatest(length(fips), 2)::INT, '0') IN (SELECT state_fips FROM states)
    FROM resp_deaths),
counts AS (
    SELECT source, count(keyed) AS n_all, count(*) FILTER (keyed) AS n_keyed, count(*) FILTER (keyed AND known) AS n_known
    FROM unnest(['county_aqi', 'pollution_readings', 'cardio_deaths', 'resp_deaths']) AS sources(source)
    LEFT JOIN flags USING (source) GROUP BY source)
SELECT *, rows_before - rows_after AS rows_dropped
FROM (SELECT source, 'has_keys' AS rule, n_all AS rows_before, n_keyed AS rows_after FROM counts
      UNION ALL SELECT source, 'known_state', n_keyed, n_known FROM counts)
