-- What each input adds, per 100,000, to the forecast from the 8 county rows that end at anchor_place.
WITH outputs AS (
    SELECT target, step, scale AS unit, mean + weight * scale AS base
    FROM model_weights JOIN model_features ON model_features.feature = target WHERE model_weights.feature = 'bias')
SELECT county_fips, state_fips, last_year, last_place, place + rows_back AS anchor_place, target, step, base, feature,
       value IS NULL AS imputed, unit * weight * (coalesce(value, median) - mean) / (scale + 1e-9) AS term,
       unit * weight * coalesce(value, median) / (scale + 1e-9) AS change_if_doubled
FROM (SELECT *, max(year) OVER county AS last_year, max(place) OVER county AS last_place
      FROM {{county_panel_values}} WINDOW county AS (PARTITION BY county_fips))
JOIN model_features USING (feature) JOIN model_weights USING (feature) JOIN outputs USING (target, step)
WHERE place + rows_back BETWEEN 8 AND last_place
