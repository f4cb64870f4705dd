WITH cells AS (
    FROM {{county_year_observed}}
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (county_fips, state_fips, year)))))
SELECT feature, year, count(z) AS n_observed, count(*) FILTER (z IS NULL) AS n_missing, avg(z) AS mean_z,
       stddev_pop(z) AS sd_z, count(*) FILTER (abs(z) > 3) AS n_outlying
FROM (SELECT feature, year, (value - mean) / (scale + 1e-9) AS z FROM cells JOIN model_features USING (feature))
GROUP BY feature, year
