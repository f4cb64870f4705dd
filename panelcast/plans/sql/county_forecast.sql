SELECT county_fips, state_fips, year, step::INT AS step,
       max(forecast) FILTER (target = 'resp_rate') AS pred_resp_rate,
       max(forecast) FILTER (target = 'cardio_rate') AS pred_cardio_rate, n_imputed
FROM (SELECT county_fips, state_fips, last_year + step AS year, step, target, max(base) + sum(term) AS forecast,
             (count(*) FILTER (imputed))::INT AS n_imputed
      FROM {{county_forecast_terms}} WHERE anchor_place = last_place GROUP BY ALL)
GROUP BY ALL
