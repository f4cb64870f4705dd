SELECT county_fips, year, list((value - mean) / (scale + 1e-9) ORDER BY ordinal) AS x,
       (count(*) - count(value))::INT AS n_missing
FROM {{county_panel_values}} JOIN model_features USING (feature) GROUP BY county_fips, year
