-- One row per archive row and target, with the code padded and null for a forecast that isn't finite.
SELECT run_id, issued_at, lpad(state_fips, greatest(length(state_fips), 2)::INT, '0') AS state_fips, state,
       base_year, year, name[6:] AS target, if(isfinite(forecast), forecast, NULL) AS value
FROM forecast_archive UNPIVOT INCLUDE NULLS (forecast FOR name IN (pred_resp_rate, pred_cardio_rate))
