WITH cells AS (
    SELECT *, lag(row_no) OVER arrival AS previous_row_no, lag(received_at) OVER arrival AS previous_received_at,
           value IS DISTINCT FROM lag(value) OVER arrival AS differs,
           [list_position(['o3', 'co', 'so2', 'no2'], split_part(measure, '_', 1)),
            list_position(['mean', 'value', 'hour', 'aqi'], split_part(measure, '_', -1))] AS place
    FROM (SELECT DISTINCT * FROM {{site_readings}})
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS('^(o3|co|so2|no2)_')))
    WINDOW arrival AS (PARTITION BY site_id, reading_date, measure ORDER BY received_at, row_no))
SELECT row_no, site_id, reading_date, received_at, previous_row_no, previous_received_at,
       coalesce(list(measure ORDER BY place) FILTER (differs), []) AS changed
FROM cells WHERE received_at <= previous_received_at + INTERVAL 90 DAYS GROUP BY 1, 2, 3, 4, 5, 6
