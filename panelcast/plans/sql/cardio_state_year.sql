SELECT state_fips, year, avg(rate) AS cardio_rate, count(rate) AS n_values
FROM {{cardio_values}} WHERE state_fips IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2
