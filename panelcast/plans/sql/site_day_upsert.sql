SELECT site_id, reading_date, row_no, received_at, COLUMNS('^(o3|co|so2|no2)_')
FROM {{site_readings}}
QUALIFY row_number() OVER (PARTITION BY site_id, reading_date ORDER BY received_at DESC, row_no DESC) = 1
