-- One row per county panel row and feature; place numbers a county's rows by year.
FROM (SELECT *, row_number() OVER (PARTITION BY county_fips ORDER BY year) AS place FROM {{county_year_panel}})
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (county_fips, state_fips, year, place))))
