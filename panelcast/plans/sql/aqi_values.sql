-- The landed county rows with finite measures under the panel's names.
SELECT state, county, year,
       if(isfinite(COLUMNS('^(aqi_.*|pm25|o3|co|no2)$')), COLUMNS('^(aqi_.*|pm25|o3|co|no2)$'), NULL) AS "\0"
FROM (SELECT state, county, year, median_aqi AS aqi_median, days_with_aqi AS aqi_days, pm25, ozone AS o3, co, no2
      FROM county_aqi)
