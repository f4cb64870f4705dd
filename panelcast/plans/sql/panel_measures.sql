-- The 24 measures of a panel in column order.
SELECT measure, ordinal::INT AS ordinal
FROM unnest(['aqi_median', 'aqi_days', 'pm25', 'o3', 'co', 'no2']) WITH ORDINALITY AS aqi(measure, ordinal)
UNION ALL SELECT measure, ordinal + 6 FROM {{reading_measures}}
UNION ALL VALUES ('cardio_rate', 23), ('resp_rate', 24)
