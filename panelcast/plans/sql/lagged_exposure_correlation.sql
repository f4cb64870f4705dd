WITH cells AS (FROM {{county_year_observed}} UNPIVOT (value FOR name IN (COLUMNS('_mean$|_rate$'))))
SELECT pollutant, outcome, lag_years::INT AS lag_years, count(x) AS n_pairs,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
FROM (FROM unnest(['o3_mean', 'co_mean', 'so2_mean', 'no2_mean']) AS pollutants(pollutant),
           unnest(['resp_rate', 'cardio_rate']) AS outcomes(outcome), range(9) AS lags(lag_years))
LEFT JOIN (SELECT a.name AS pollutant, b.name AS outcome, b.year - a.year AS lag_years, a.value AS x, b.value AS y
           FROM cells a JOIN cells b USING (county_fips)) USING (pollutant, outcome, lag_years)
GROUP BY ALL
