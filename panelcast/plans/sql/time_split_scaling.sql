WITH carried AS (
    SELECT county_fips, year, if(year <= max(year) OVER () - 5, 'fit', 'holdout') AS split,
           last_value(COLUMNS(* EXCLUDE (county_fips, state_fips, year)) IGNORE NULLS)
               OVER (PARTITION BY county_fips ORDER BY year)
    FROM {{county_year_observed}}),
filled AS (
    SELECT county_fips, year, split, feature,
           coalesce(value, median(value) FILTER (split = 'fit') OVER (PARTITION BY feature)) AS filled,
           if(split = 'fit', filled, NULL) AS fitted
    FROM carried UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (county_fips, year, split))))),
scaled AS (
    SELECT county_fips, year, split, feature,
           (filled - avg(fitted) OVER whole)
               / if(min(fitted) OVER whole = max(fitted) OVER whole, 1, stddev_pop(fitted) OVER whole) AS z
    FROM filled WINDOW whole AS (PARTITION BY feature))
FROM scaled PIVOT (first(z) FOR feature IN (
    'aqi_median', 'aqi_days', 'pm25', 'o3', 'co', 'no2',
    'o3_mean', 'o3_1st_max_value', 'o3_1st_max_hour', 'o3_aqi', 'co_mean', 'co_1st_max_value', 'co_1st_max_hour',
    'co_aqi', 'so2_mean', 'so2_1st_max_value', 'so2_1st_max_hour', 'so2_aqi', 'no2_mean', 'no2_1st_max_value',
    'no2_1st_max_hour', 'no2_aqi', 'cardio_rate', 'resp_rate'))
