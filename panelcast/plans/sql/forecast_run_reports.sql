-- The archives are replaced by the new run alone, and the statements of the three reports read those.
WITH new_run AS (
    SELECT coalesce(max(run_id), 0) + 1 AS run_id
    FROM (SELECT run_id FROM forecast_archive UNION ALL SELECT run_id FROM scenario_archive))
FROM new_run, (
    WITH forecast_archive AS (
        SELECT 0 AS run_id, NULL AS issued_at, NULL AS base_year,
               * REPLACE (resp_per_100k AS pred_resp_rate, cardio_per_100k AS pred_cardio_rate)
        FROM {{state_forecast}}),
    scenario_archive AS (SELECT 0 AS run_id, * FROM {{pollutant_what_if}})
    SELECT 'grid' AS report, target, state AS label, year::VARCHAR AS period, value, row_pos, col_pos
    FROM {{forecast_grids}}
    UNION ALL BY NAME
    SELECT 'map' AS report, if(outcome LIKE 'Resp%', 'resp_rate', 'cardio_rate') AS target, state AS label,
           year::VARCHAR AS period, value, range_min, range_max
    FROM {{forecast_map_table}}
    UNION ALL BY NAME
    SELECT 'what_if' AS report, target, family AS label, 'all' AS period, change_pct AS value, bubble_size, sentence
    FROM {{what_if_report}})
