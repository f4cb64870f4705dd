SELECT run_id, family, (row_number() OVER (PARTITION BY run_id ORDER BY family))::INT AS menu_pos,
       count(*) AS n_targets, max(change_pct) FILTER (target = 'resp_rate') AS resp_change_pct,
       max(change_pct) FILTER (target = 'cardio_rate') AS cardio_change_pct
FROM {{what_if_report}} GROUP BY run_id, family
