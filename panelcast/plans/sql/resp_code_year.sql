SELECT lpad(fips, greatest(length(fips), 2)::INT, '0') AS code, year_id AS year,
       avg(rate) FILTER (isfinite(rate)) AS resp_rate, count(rate) FILTER (isfinite(rate)) AS n_values
FROM resp_deaths WHERE fips IS NOT NULL AND year_id IS NOT NULL GROUP BY 1, 2
