WITH families AS (
    SELECT run_id,
           CASE WHEN contains(lower(pollutant), 'o3') THEN 'O₃ (Ozone)'
                WHEN contains(lower(pollutant), 'no2') THEN 'NO₂ (Nitrogen Dioxide)'
                WHEN contains(lower(pollutant), 'so2') THEN 'SO₂ (Sulfur Dioxide)'
                WHEN contains(lower(pollutant), 'co') THEN 'CO (Carbon Monoxide)' ELSE pollutant END AS family,
           target,
           CASE target WHEN 'resp_rate' THEN 'Respiratory Mortality'
                       WHEN 'cardio_rate' THEN 'Cardiovascular Mortality' END AS outcome,
           avg(avg_delta) FILTER (isfinite(avg_delta)) AS avg_delta
    FROM scenario_archive WHERE pollutant IS NOT NULL AND target IS NOT NULL GROUP BY ALL)
SELECT *, 100 * avg_delta AS change_pct, if(abs(change_pct) < 0.01, 0.01, abs(change_pct)) AS bubble_size,
       CASE WHEN change_pct > 0 THEN 'increase' WHEN change_pct <= 0 THEN 'decrease' END AS direction,
       'A 10% rise in ' || family || ' is predicted to cause a ' || printf('%.2f', abs(change_pct)) || '% '
           || direction || ' in ' || outcome || ' across the U.S.' AS sentence
FROM families
