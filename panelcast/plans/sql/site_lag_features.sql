WITH histories AS (
    SELECT site_id, month_start, feature, value,
           list(value) OVER (PARTITION BY site_id, feature ORDER BY month_start
                             ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS earlier
    FROM {{site_month_panel}} UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('_mean$'))))
SELECT * EXCLUDE (earlier), [earlier[-k] FOR k IN range(1, 9)] AS lags, list_avg(earlier) AS lag_mean FROM histories
