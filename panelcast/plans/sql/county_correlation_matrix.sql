WITH cells AS (
    FROM (SELECT * REPLACE (year::DOUBLE AS year), year AS row_year FROM {{county_year_panel}})
    UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (county_fips, state_fips, row_year))))),
names AS (SELECT measure FROM {{panel_measures}} UNION ALL SELECT 'year')
SELECT left_column, right_column, count(x) AS n_pairs, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
FROM (FROM names a(left_column), names b(right_column))
LEFT JOIN (SELECT a.name AS left_column, b.name AS right_column, a.value AS x, b.value AS y
           FROM cells a JOIN cells b USING (county_fips, row_year)) USING (left_column, right_column)
GROUP BY left_column, right_column
