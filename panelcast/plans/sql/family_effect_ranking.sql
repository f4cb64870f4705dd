SELECT target, family,
       (row_number() OVER (PARTITION BY target ORDER BY abs(avg(avg_delta)) DESC, family))::INT AS effect_rank,
       count(*) AS n_runs, count(*) FILTER (avg_delta > 0) AS n_increase,
       avg(avg_delta) AS mean_delta, stddev_samp(avg_delta) AS sd_delta
FROM {{what_if_report}} WHERE avg_delta IS NOT NULL AND outcome IS NOT NULL GROUP BY target, family
