SELECT panel.*, coalesce(n, 0) AS new_readings
FROM {{state_year_panel}} panel
LEFT JOIN (SELECT lower(state) AS state, year(reading_date) AS year, count(*) AS n
           FROM {{clean_readings}} WHERE received_at >= '2023-01-01' GROUP BY 1, 2) USING (state, year)
