WITH offered AS (
    SELECT lower(state) AS state, lower(county) AS county, year, source_file, line_no,
           if(isfinite(COLUMNS('.*_aqi$|^(pm25|ozone|co|no2)$')), COLUMNS('.*_aqi$|^(pm25|ozone|co|no2)$'), NULL) AS "\0"
    FROM (FROM county_aqi UNION ALL BY NAME SELECT *, file_name AS source_file FROM {{aqi_file_rows}}))
SELECT state, county, year, source_file, median_aqi, days_with_aqi, pm25, ozone, co, no2,
       CASE WHEN line_no IS NULL THEN 'kept'
            WHEN bool_or(line_no IS NULL) OVER (PARTITION BY state, county, year) THEN 'updated'
            ELSE 'inserted' END AS action
FROM offered WHERE state IS NOT NULL AND county IS NOT NULL AND year IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY state, county, year
    ORDER BY line_no IS NULL, source_file DESC, line_no DESC, median_aqi DESC NULLS LAST,
             days_with_aqi DESC NULLS LAST, pm25 DESC NULLS LAST, ozone DESC NULLS LAST, co DESC NULLS LAST,
             no2 DESC NULLS LAST) = 1
