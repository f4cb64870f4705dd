SELECT row_no, site_id, reading_date,
       coalesce(last_value(COLUMNS('^(o3|co|so2|no2)_') IGNORE NULLS) OVER up,
                last_value(COLUMNS('^(o3|co|so2|no2)_') IGNORE NULLS) OVER down)
FROM {{site_readings}}
WINDOW up AS (PARTITION BY site_id ORDER BY reading_date, row_no),
       down AS (PARTITION BY site_id ORDER BY reading_date DESC, row_no DESC)
