SELECT row_number() OVER (ORDER BY county_fips, year) AS row_pos, *
FROM {{county_year_panel}} WHERE year BETWEEN 2010 AND 2020
