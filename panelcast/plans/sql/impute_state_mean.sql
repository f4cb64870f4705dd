SELECT row_no, lower(state) AS state,
       coalesce(COLUMNS('^(o3|co|so2|no2)_'),
                avg(COLUMNS('^(o3|co|so2|no2)_')) FILTER (state IS NOT NULL) OVER (PARTITION BY lower(state)))
FROM {{clean_readings}}
