SELECT row_no,
       coalesce((COLUMNS('^(o3|co|so2|no2)_.*') - min(COLUMNS('^(o3|co|so2|no2)_.*')) OVER ())
                    / nullif(max(COLUMNS('^(o3|co|so2|no2)_.*')) OVER () - min(COLUMNS('^(o3|co|so2|no2)_.*')) OVER (), 0),
                COLUMNS('^(o3|co|so2|no2)_.*') * 0) AS "\0"
FROM {{clean_readings}}
