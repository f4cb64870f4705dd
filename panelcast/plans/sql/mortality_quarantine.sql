SELECT *,
       CASE WHEN code IS NULL OR NOT regexp_full_match(code, '[0-9]+') THEN 'bad_code'
            WHEN year_text IS NULL OR NOT regexp_matches(year_text, '[0-9]{4}') THEN 'no_year'
            WHEN NOT regexp_full_match(year_text, '[0-9]{4}') THEN 'loose_year'
            WHEN NOT coalesce(regexp_matches(data_value, '[0-9]'), isfinite(rate), false) THEN 'no_value'
            WHEN NOT regexp_full_match(data_value, '-?[0-9]+([.,][0-9]+)?') THEN 'loose_value'
            WHEN rate < 0 OR regexp_full_match(data_value, '-.*[1-9].*') THEN 'negative' END AS reason
FROM (SELECT 'cardio' AS source, locationid AS code, year AS year_text, data_value, NULL::DOUBLE AS rate
      FROM cardio_deaths
      UNION ALL SELECT 'resp', fips, year_id::VARCHAR, NULL, rate FROM resp_deaths)
WHERE reason IS NOT NULL
