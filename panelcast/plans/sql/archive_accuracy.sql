WITH truths AS (
    SELECT code AS state_fips, year, 'resp_rate' AS target, resp_rate AS truth FROM {{resp_code_year}}
    UNION ALL SELECT state_fips, year, 'cardio_rate', cardio_rate FROM {{cardio_state_year}}),
pairs AS (
    SELECT run_id, target, year - base_year AS step, truth, value - truth AS error
    FROM {{archived_forecasts}} JOIN truths USING (state_fips, year, target)
    WHERE step IS NOT NULL AND error IS NOT NULL),
steps AS (
    SELECT run_id, target,
           if(min(truth) = max(truth), bool_and(error = 0)::DOUBLE, 1 - avg(error ** 2) / var_pop(truth)) AS score
    FROM pairs GROUP BY run_id, target, step HAVING count(*) > 1)
SELECT run_id, target, n_pairs, count(score) AS n_steps, mae, rmse, avg(score) AS r2
FROM (SELECT run_id, target, count(*) AS n_pairs, avg(abs(error)) AS mae, sqrt(avg(error ** 2)) AS rmse
      FROM pairs GROUP BY ALL)
LEFT JOIN steps USING (run_id, target) GROUP BY ALL
