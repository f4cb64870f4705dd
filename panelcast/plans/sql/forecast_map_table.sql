SELECT run_id, if(target = 'resp_rate', 'Respiratory Mortality', 'Cardiovascular Mortality') AS outcome,
       state, year, value, min(value) OVER run AS range_min, max(value) OVER run AS range_max
FROM {{archived_forecasts}} WHERE state IS NOT NULL AND year IS NOT NULL
WINDOW run AS (PARTITION BY run_id, target)
