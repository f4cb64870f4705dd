SELECT *, (128 - list_count(flatten(x)))::INT AS n_missing
FROM (SELECT site_id, min(month_start) AS first_month, max(month_start) AS anchor_month,
             list(measures ORDER BY month_start) AS x
      FROM (SELECT site_id, month_start, list_value(*COLUMNS('^(o3|co|so2|no2)_')) AS measures FROM {{site_month_panel}}
            QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY month_start DESC) <= 8)
      GROUP BY site_id HAVING count(*) = 8)
