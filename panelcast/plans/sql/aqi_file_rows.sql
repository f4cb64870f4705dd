WITH texts AS (
    SELECT file_name, line_no,
           [if(field IN ('', 'NA', 'N/A', 'NaN', 'null'), NULL, field) FOR field IN
               [fields[list_position(headers, name)] FOR name IN
                   ['state', 'county', 'year', 'median aqi', 'days with aqi', 'pm2.5', 'ozone', 'co', 'no2']]] AS t
    FROM {{aqi_file_fields}} JOIN {{aqi_file_gate}} USING (file_name)
    WHERE status = 'accepted' AND line_no <> 1 AND len(fields) <= len(headers)),
numbers AS (
    SELECT *, [if(regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                  AND isfinite(try_cast(field AS DOUBLE)), try_cast(field AS DOUBLE), NULL) FOR field IN t] AS n
    FROM texts)
SELECT file_name, line_no, t[1] AS state, t[2] AS county,
       if(n[3] = floor(n[3]), try_cast(n[3] AS BIGINT), NULL) AS year,
       n[4] AS median_aqi, n[5] AS days_with_aqi, n[6] AS pm25, n[7] AS ozone, n[8] AS co, n[9] AS no2
FROM numbers
