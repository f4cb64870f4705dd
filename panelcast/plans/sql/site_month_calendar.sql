WITH panel AS {{site_month_panel}},
months AS (
    SELECT site_id, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM panel GROUP BY site_id)
SELECT site_id, month_start, n_readings IS NOT NULL AS is_observed,
       date_diff('month', max(panel.month_start) OVER up, month_start)::INT AS months_stale,
       coalesce(last_value(COLUMNS('_mean$') IGNORE NULLS) OVER up, last_value(COLUMNS('_mean$') IGNORE NULLS) OVER down)
FROM months LEFT JOIN panel USING (site_id, month_start)
WINDOW up AS (PARTITION BY site_id ORDER BY month_start), down AS (PARTITION BY site_id ORDER BY month_start DESC)
