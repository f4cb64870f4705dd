WITH episodes AS {{pollution_episodes}}
SELECT site_id, a.gas AS gas_a, a.start_date AS start_a, b.gas AS gas_b, b.start_date AS start_b,
       greatest(a.start_date, b.start_date) AS overlap_start, least(a.end_date, b.end_date) AS overlap_end,
       (overlap_end - overlap_start + 1)::INT AS overlap_days, a.peak_aqi AS peak_a, b.peak_aqi AS peak_b
FROM episodes a JOIN episodes b USING (site_id)
WHERE a.gas < b.gas AND a.start_date <= b.end_date AND b.start_date <= a.end_date
