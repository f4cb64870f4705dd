SELECT site_id, month_start AS anchor_month,
       list([o3_mean, co_mean, so2_mean, no2_mean]) OVER (series ROWS 7 PRECEDING) AS x,
       list(o3_mean) OVER (series ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS y
FROM {{site_month_panel}}
WINDOW series AS (PARTITION BY site_id ORDER BY month_start)
QUALIFY list_count(flatten(x)) = 32 AND list_count(y) = 5
