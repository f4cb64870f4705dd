WITH cells AS {{county_panel_values}},
filled AS (
    SELECT target, county_fips, year, feature,
           coalesce(value, median(value) OVER (PARTITION BY target, feature)) AS value
    FROM cells JOIN (SELECT county_fips, year, feature AS target FROM cells
                     WHERE feature LIKE '%_rate' AND value IS NOT NULL) USING (county_fips, year)),
scaled AS (
    SELECT *, min(value) OVER whole < max(value) OVER whole AS kept,
           if(kept, (value - avg(value) OVER whole) / stddev_pop(value) OVER whole, 0) AS z
    FROM filled WINDOW whole AS (PARTITION BY target, feature)),
inputs AS (
    SELECT target, county_fips, year, coalesce(list(z ORDER BY ordinal) FILTER (kept), []) AS features,
           max(z) FILTER (feature = target) AS label
    FROM scaled JOIN {{panel_measures}} ON feature = measure GROUP BY ALL)
SELECT target, county_fips, year AS anchor_year, list(features) OVER (series ROWS 7 PRECEDING) AS x,
       list(label) OVER (series ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS y
FROM inputs WINDOW series AS (PARTITION BY target, county_fips ORDER BY year)
QUALIFY len(x) = 8 AND len(y) = 5
