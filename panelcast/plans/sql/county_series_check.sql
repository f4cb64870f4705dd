WITH years AS (
    SELECT lower(state) AS state, lower(county) AS county, year, count(*) AS copies FROM county_aqi
    WHERE state IS NOT NULL AND county IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2, 3),
spaced AS (
    SELECT *, lead(year, 1, year + 1) OVER series - year - 1 AS gap,
           count(*) OVER (series RANGE BETWEEN CURRENT ROW AND 12 FOLLOWING) AS present
    FROM years WINDOW series AS (PARTITION BY state, county ORDER BY year))
SELECT state, county, min(year) AS first_year, max(year) AS last_year, sum(copies)::BIGINT AS n_rows,
       count(*) AS n_years, count(*) FILTER (copies > 1) AS repeated_years,
       last_year - first_year + 1 - n_years AS missing_years, max(gap) AS longest_gap,
       greatest(n_years - 12, 0) AS n_windows, count(*) FILTER (present = 13) AS unbroken_windows
FROM spaced GROUP BY state, county
