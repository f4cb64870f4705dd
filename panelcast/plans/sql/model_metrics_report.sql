WITH cells AS {{state_panel_values}},
errors AS (
    SELECT target, step, (truth.value - mean) / scale AS actual, forecast - actual AS error,
           ('0x' || left(md5('42|' || f.state_fips || '|' || anchor.year), 8))::BIGINT % 100 AS bucket,
           CASE WHEN bucket < 70 THEN 'train' WHEN bucket < 85 THEN 'validation' ELSE 'test' END AS split
    FROM {{state_window_forecasts}} f JOIN model_features ON model_features.feature = target
    JOIN cells anchor ON (anchor.state_fips, anchor.feature, anchor.place) = (f.state_fips, target, anchor_place)
    JOIN cells truth ON (truth.state_fips, truth.feature, truth.place) = (f.state_fips, target, anchor_place + step)
    QUALIFY count(error) OVER (PARTITION BY target, f.state_fips, anchor_place) = 5),
steps AS (
    SELECT target, split, count(*) AS n_samples, avg(abs(error)) AS mae, avg(error ** 2) AS mse,
           if(min(actual) = max(actual), bool_and(error = 0)::DOUBLE, 1 - mse / var_pop(actual)) AS score
    FROM errors GROUP BY target, split, step)
SELECT target, split, n_samples, avg(mae) AS mae, sqrt(avg(mse)) AS rmse, if(n_samples > 1, avg(score), NULL) AS r2
FROM steps GROUP BY target, split, n_samples
