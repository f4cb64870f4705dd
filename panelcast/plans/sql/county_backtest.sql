WITH rates AS (SELECT county_fips, feature AS target, place, value FROM {{county_panel_values}} WHERE value IS NOT NULL),
forecasts AS (
    SELECT county_fips, state_fips, anchor_place, anchor_place + step AS place, target, step,
           max(base) + sum(term) AS forecast
    FROM {{county_forecast_terms}} WHERE anchor_place + 5 <= last_place GROUP BY ALL)
SELECT state_fips, target, step::INT AS step, count(*) AS n_samples, avg(abs(forecast - value)) AS mae,
       sqrt(avg((forecast - value) ** 2)) AS rmse, avg(forecast - value) AS bias, avg(abs(known - value)) AS naive_mae
FROM forecasts JOIN rates USING (county_fips, target, place)
JOIN (SELECT county_fips, target, place AS anchor_place, value AS known FROM rates) USING (county_fips, target, anchor_place)
GROUP BY ALL
