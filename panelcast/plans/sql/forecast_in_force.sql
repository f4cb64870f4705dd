WITH arrivals AS (
    SELECT DISTINCT row_no, unnest(['resp_rate', 'cardio_rate']) AS target, state_fips, year(reading_date) AS year,
           received_at
    FROM {{clean_readings}} JOIN states ON lower(state) = state_name WHERE reading_date IS NOT NULL)
SELECT arrivals.*, run_id, issued_at, value AS forecast
FROM arrivals LEFT JOIN (FROM {{archived_forecasts}} WHERE value IS NOT NULL) issued
    ON issued.state_fips = arrivals.state_fips AND issued.year = arrivals.year AND issued.target = arrivals.target
    AND issued_at BETWEEN received_at - INTERVAL 365 DAYS AND received_at
QUALIFY row_number() OVER (PARTITION BY row_no, arrivals.target ORDER BY issued_at DESC, run_id DESC, value DESC) = 1
