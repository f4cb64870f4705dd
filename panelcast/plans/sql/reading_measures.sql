-- The 16 pollutant measures in table order.
SELECT gas || '_' || kind AS measure, gas, (4 * (g - 1) + k)::INT AS ordinal
FROM unnest(['o3', 'co', 'so2', 'no2']) WITH ORDINALITY AS gases(gas, g),
     unnest(['mean', '1st_max_value', '1st_max_hour', 'aqi']) WITH ORDINALITY AS kinds(kind, k)
