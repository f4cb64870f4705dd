WITH files AS (
    SELECT file_name, n_lines, coalesce([lower(trim(name, ' ')) FOR name IN fields], []) AS headers
    FROM (SELECT file_name, count(*) FILTER (line_no <> 1 AND line <> '') AS n_lines FROM aqi_file_lines GROUP BY 1)
    LEFT JOIN (FROM {{aqi_file_fields}} WHERE line_no = 1) USING (file_name)),
checked AS (
    SELECT *, [name FOR name IN ['state', 'year', 'median aqi', 'days with aqi']
               IF NOT list_contains(headers, name)] AS missing
    FROM files)
SELECT file_name,
       CASE WHEN NOT (starts_with(file_name, 'annual_aqi_by_county_') AND ends_with(file_name, '.csv')) THEN 'ignored'
            WHEN len(missing) > 0 THEN 'missing_columns'
            WHEN list_unique(headers) < len(headers) THEN 'name_clash' ELSE 'accepted' END AS status,
       headers, missing, n_lines
FROM checked
