-- One row per reading and measure.
FROM {{clean_readings}} UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS('^(o3|co|so2|no2)_')))
