SELECT coalesce(state_fips, '00') AS state_fips, state_abbr, means.*
FROM (SELECT lower(state) AS state, year, avg(COLUMNS(* EXCLUDE (state, county, year)))
      FROM {{aqi_values}} WHERE state IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2) means
LEFT JOIN states ON state = state_name
