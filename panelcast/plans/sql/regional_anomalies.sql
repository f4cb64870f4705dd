WITH cells AS (
    SELECT county_fips, state_fips, year, measure, value, median(value) OVER (PARTITION BY measure, year) AS median
    FROM (UNPIVOT {{county_year_observed}} ON o3_mean, co_mean, so2_mean, no2_mean, resp_rate, cardio_rate
          INTO NAME measure VALUE value)),
scored AS (
    SELECT *, 0.6745::DOUBLE * (value - median) / mad AS score
    FROM (SELECT *, median(abs(value - median)) OVER (PARTITION BY measure, year) AS mad FROM cells) WHERE mad >= 1e-9)
SELECT *, count(*) OVER series AS n_years, count(*) FILTER (abs(score) > 3.5) OVER series AS n_anomalous
FROM scored WINDOW series AS (PARTITION BY county_fips, measure) QUALIFY abs(score) > 3.5
