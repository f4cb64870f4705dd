WITH cells AS (
    SELECT *, max(year) FILTER (value IS NOT NULL) OVER (PARTITION BY county_fips, measure ORDER BY year) AS seen,
           count(value) OVER (PARTITION BY county_fips, measure) AS n_ever
    FROM {{county_year_observed}}
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (county_fips, state_fips, year)))))
SELECT measure, year, count(value) AS n_observed, count(*) FILTER (seen < year) AS n_forward,
       count(*) FILTER (seen IS NULL AND n_ever > 0) AS n_back, count(*) FILTER (n_ever = 0) AS n_missing,
       max(year - seen) FILTER (seen < year) AS oldest_forward
FROM cells GROUP BY measure, year
