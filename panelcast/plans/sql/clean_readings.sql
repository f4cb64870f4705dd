-- Every reading, with its day if the date is valid, and nulls for measures that aren't finite.
SELECT row_no, site_id, address, state, county, received_at,
       CASE WHEN date LIKE '0000%' OR date LIKE '%0000' THEN NULL
            WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')
            WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(date, '%m/%d/%Y')
       END::DATE AS reading_date,
       if(isfinite(COLUMNS('^(o3|co|so2|no2)_.*')), COLUMNS('^(o3|co|so2|no2)_.*'), NULL) AS "\0"
FROM pollution_readings
