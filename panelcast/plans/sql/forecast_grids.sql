WITH cells AS (
    SELECT target, state, year, avg(value) AS value FROM {{archived_forecasts}}
    WHERE state IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL GROUP BY ALL)
SELECT target, state, year, (dense_rank() OVER (PARTITION BY target ORDER BY state))::INT AS row_pos,
       (dense_rank() OVER (PARTITION BY target ORDER BY year))::INT AS col_pos, value
FROM (SELECT DISTINCT target, state FROM cells) JOIN (SELECT DISTINCT target, year FROM cells) USING (target)
LEFT JOIN cells USING (target, state, year)
