WITH cells AS (SELECT *, max(place) OVER (PARTITION BY county_fips) AS n FROM {{county_panel_values}}),
lacking AS (
    SELECT county_fips, list(feature ORDER BY ordinal) AS features
    FROM (SELECT DISTINCT county_fips, feature FROM cells WHERE value IS NULL AND n >= 8 AND place > n - 8)
    JOIN model_features USING (feature) GROUP BY county_fips)
SELECT county_fips, state_fips, coalesce(n, 0) AS n_rows, last_year,
       CASE WHEN n_rows = 0 THEN 'no_rows' WHEN n_rows < 8 THEN 'too_short'
            WHEN features IS NOT NULL THEN 'missing_inputs' ELSE 'complete' END AS status,
       coalesce(features, []) AS missing_features
FROM counties LEFT JOIN (SELECT county_fips, n, max(year) AS last_year FROM cells GROUP BY ALL) USING (county_fips)
LEFT JOIN lacking USING (county_fips)
