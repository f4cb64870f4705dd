-- One row per state panel row and feature; place numbers a state's rows by year.
FROM (SELECT *, row_number() OVER (PARTITION BY state_fips ORDER BY year) AS place FROM {{state_year_panel}})
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (state_fips, state_abbr, state, year, place))))
