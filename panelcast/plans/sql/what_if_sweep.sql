SELECT state_fips, gas, shift_pct, target, step::INT AS step, count(*) AS n_counties, avg(shifted) AS mean_forecast,
       min(shifted) AS min_forecast, max(shifted) AS max_forecast
FROM (SELECT *, forecast + exposure * shift_pct / 100 AS shifted
      FROM {{county_gas_exposures}}, unnest([-20, -10, 0, 10, 20]) AS shifts(shift_pct))
GROUP BY ALL
