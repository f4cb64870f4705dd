SELECT county_fips, state_fips, year,
       coalesce(last_value(COLUMNS(* EXCLUDE (county_fips, state_fips, year)) IGNORE NULLS) OVER up,
                last_value(COLUMNS(* EXCLUDE (county_fips, state_fips, year)) IGNORE NULLS) OVER down)
FROM {{county_year_observed}}
WINDOW up AS (PARTITION BY county_fips ORDER BY year), down AS (PARTITION BY county_fips ORDER BY year DESC)
