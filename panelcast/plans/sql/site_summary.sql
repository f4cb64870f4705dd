WITH readings AS {{site_readings}}
SELECT *, n_months >= 8 AS can_forecast
FROM (SELECT site_id, address, state, county FROM readings
      QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY reading_date, row_no) = 1)
JOIN (SELECT site_id, min(reading_date) AS first_date, max(reading_date) AS last_date, year(last_date) AS last_year,
             count(*) AS n_readings, count(DISTINCT date_trunc('month', reading_date)) AS n_months
      FROM readings GROUP BY site_id) USING (site_id)
