WITH readings AS (
    SELECT state_fips, list_value(*COLUMNS('^(o3|co|so2|no2)_')) AS measures
    FROM {{clean_readings}} JOIN states ON lower(state) = state_name),
pairs AS (
    SELECT state_fips, a.measure AS left_column, b.measure AS right_column,
           measures[a.ordinal] + 0 * measures[b.ordinal] AS x, measures[b.ordinal] + 0 * measures[a.ordinal] AS y
    FROM readings, {{reading_measures}} a JOIN {{reading_measures}} b ON a.ordinal < b.ordinal)
SELECT state_fips, left_column, right_column, count(x) AS n_pairs,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
FROM pairs GROUP BY state_fips, left_column, right_column
