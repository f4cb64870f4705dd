SELECT lpad(locationid, greatest(length(locationid), 5)::INT, '0') AS code, left(code, 2) AS state_fips,
       try_cast(regexp_extract(cardio_deaths.year, '[0-9]{4}') AS BIGINT) AS year,
       try_cast(regexp_extract(replace(data_value, ',', '.'), '[0-9]+\.?[0-9]*') AS DOUBLE) AS rate
FROM cardio_deaths
