WITH cells AS (FROM {{state_panel_values}} WHERE value IS NOT NULL)
SELECT pollutant, outcome, count(x) AS n_pairs, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
FROM (SELECT measure AS pollutant, unnest(['resp_rate', 'cardio_rate']) AS outcome
      FROM {{panel_measures}} WHERE regexp_matches(measure, 'o3|no2|so2|co|pm'))
LEFT JOIN (SELECT a.feature AS pollutant, b.feature AS outcome, a.value AS x, b.value AS y
           FROM cells a JOIN cells b USING (state_fips, year)) USING (pollutant, outcome)
GROUP BY pollutant, outcome
