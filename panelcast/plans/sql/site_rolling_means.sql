WITH on_time AS (FROM {{site_readings}} WHERE received_at::DATE - reading_date BETWEEN 0 AND 30),
windowed AS (
    SELECT *, reading_date - (((reading_date - DATE '1970-01-01') % 10 + 10) % 10 + unnest([0, 10, 20]))::INT AS opens
    FROM on_time)
SELECT site_id, opens AS window_start, opens + 29 AS window_end, count(*) AS n_readings, avg(COLUMNS('_mean$'))
FROM windowed WHERE (SELECT max(reading_date) FROM on_time) - (opens + 29) > 30 GROUP BY site_id, opens
