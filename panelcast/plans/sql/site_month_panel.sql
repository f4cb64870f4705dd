SELECT site_id, date_trunc('month', reading_date)::DATE AS month_start, count(*) AS n_readings,
       count(DISTINCT reading_date) AS n_days, avg(COLUMNS('^(o3|co|so2|no2)_'))
FROM {{site_readings}} GROUP BY 1, 2
