-- The stored model's scaled forecasts from every run of 8 state rows, whose last row is at anchor_place.
SELECT state_fips, place + rows_back AS anchor_place, target, step,
       if(count(value) = 160, bias + sum(weight * (value - mean) / (scale + 1e-9)), NULL) AS forecast
FROM {{state_panel_values}} JOIN model_features USING (feature) JOIN model_weights USING (feature)
JOIN (SELECT target, step, weight AS bias FROM model_weights WHERE feature = 'bias') USING (target, step)
GROUP BY state_fips, anchor_place, target, step, bias HAVING count(*) = 160
