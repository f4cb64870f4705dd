WITH windows AS (
    SELECT * FROM (SELECT *, max(place) OVER (PARTITION BY state_fips) - place AS rows_back FROM {{state_panel_values}})
    JOIN model_features USING (feature) WHERE rows_back < 8
    QUALIFY count(value) OVER (PARTITION BY state_fips) = 160),
steps AS (
    SELECT feature AS pollutant, target, count(DISTINCT state_fips) AS n,
           sum(weight * 0.1 * value / (scale + 1e-9)) / n AS change
    FROM windows JOIN model_weights USING (feature, rows_back) GROUP BY feature, target, step)
SELECT pollutant, target, avg(change) AS avg_delta, max(change) AS max_delta, min(change) AS min_delta,
       coalesce(max(n), 0) AS n_states
FROM (SELECT measure AS pollutant, unnest(['resp_rate', 'cardio_rate']) AS target FROM {{reading_measures}})
LEFT JOIN steps USING (pollutant, target) GROUP BY pollutant, target
