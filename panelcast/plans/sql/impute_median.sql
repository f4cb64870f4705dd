WITH cells AS (
    FROM (SELECT row_number() OVER () AS copy, * FROM pollution_readings)
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS('^(o3|co|so2|no2)_')))),
medians AS (
    SELECT measure, (sorted[(len(sorted) + 1) // 2] + sorted[len(sorted) // 2 + 1]) / 2 AS median
    FROM (SELECT measure, list(value ORDER BY value) AS sorted FROM cells WHERE NOT isnan(value) GROUP BY measure)),
imputed AS (
    SELECT copy, row_no, measure, CASE WHEN isfinite(value) THEN value WHEN isfinite(median) THEN median END AS filled,
           (16 - count(*) FILTER (isfinite(value)) OVER (PARTITION BY copy))::INT AS n_missing
    FROM cells LEFT JOIN medians USING (measure))
SELECT * EXCLUDE (copy, n_missing), n_missing
FROM imputed PIVOT (first(filled) FOR measure IN (
    'o3_mean', 'o3_1st_max_value', 'o3_1st_max_hour', 'o3_aqi', 'co_mean', 'co_1st_max_value', 'co_1st_max_hour',
    'co_aqi', 'so2_mean', 'so2_1st_max_value', 'so2_1st_max_hour', 'so2_aqi', 'no2_mean', 'no2_1st_max_value',
    'no2_1st_max_hour', 'no2_aqi'))
