WITH candidates AS (
    SELECT *, row_number() OVER (PARTITION BY state_fips, year, target
                                 ORDER BY issued_at DESC, run_id DESC, value DESC) AS place
    FROM {{archived_forecasts}} WHERE state_fips IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL)
SELECT *, value - previous_value AS revision
FROM (SELECT state_fips, year, target, winner.run_id, winner.issued_at, winner.value,
             arg_min(other.value, other.place) FILTER (other.run_id <> winner.run_id) AS previous_value
      FROM candidates winner JOIN candidates other USING (state_fips, year, target)
      WHERE winner.place = 1 GROUP BY ALL)
