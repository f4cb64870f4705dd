SELECT county_fips, gas, target, avg(forecast) AS baseline, avg(exposure / 10) AS avg_delta,
       max(exposure / 10) AS max_delta, min(exposure / 10) AS min_delta,
       100 * avg_delta / nullif(baseline, 0) AS change_pct
FROM {{county_gas_exposures}} WHERE gas <> 'all' GROUP BY county_fips, gas, target
