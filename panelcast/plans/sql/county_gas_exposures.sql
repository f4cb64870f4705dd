-- Each county's forecasts, and how much doubling one gas, or all of them, would add.
SELECT county_fips, state_fips, raised AS gas, target, step, max(base) + sum(term) AS forecast,
       sum(change_if_doubled) FILTER (measures.gas = raised OR (raised = 'all' AND measures.gas IS NOT NULL)) AS exposure
FROM {{county_forecast_terms}} LEFT JOIN {{reading_measures}} measures ON feature = measure,
     unnest(['o3', 'co', 'so2', 'no2', 'all']) AS scenarios(raised)
WHERE anchor_place = last_place GROUP BY county_fips, state_fips, raised, target, step
