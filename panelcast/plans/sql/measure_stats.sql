SELECT measure, ordinal, count(value) AS n_finite, count(row_no) - count(value) AS n_missing, median(value) AS median,
       avg(value) AS mean, stddev_samp(value) AS sample_sd, stddev_pop(value) AS population_sd,
       min(value) AS min_value, max(value) AS max_value
FROM {{reading_measures}} LEFT JOIN {{reading_values}} USING (measure) GROUP BY measure, ordinal
