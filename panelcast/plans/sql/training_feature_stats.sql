WITH cells AS {{state_panel_values}},
filled AS (
    SELECT target, feature, value, median(value) OVER (PARTITION BY target, feature) AS median,
           coalesce(value, median) AS filled
    FROM cells JOIN (SELECT state_fips, year, feature AS target FROM cells
                     WHERE feature LIKE '%_rate' AND value IS NOT NULL) USING (state_fips, year)),
stats AS (
    SELECT target, feature, count(DISTINCT value) > 1 AS varies, count(*) - count(value) AS n_missing,
           max(median) AS median, avg(filled) AS mean, stddev_pop(filled) AS scale
    FROM filled GROUP BY target, feature)
SELECT target, feature, coalesce(varies, false) AS kept,
       if(kept, count(*) FILTER (kept) OVER (PARTITION BY target ORDER BY place), NULL)::INT AS ordinal,
       coalesce(n_missing, 0) AS n_missing, median, if(kept, mean, NULL) AS mean, if(kept, scale, NULL) AS scale
FROM (SELECT unnest(['resp_rate', 'cardio_rate']) AS target, measure AS feature, ordinal AS place FROM {{panel_measures}})
LEFT JOIN stats USING (target, feature)
