WITH days AS (
    SELECT county_fips, reading_date, max(greatest(o3_aqi, co_aqi, so2_aqi, no2_aqi)) AS peak
    FROM {{clean_readings}} r JOIN {{county_name_lookup}} c ON lower(r.state) = c.state AND lower(r.county) = c.county
    WHERE county_fips IS NOT NULL AND reading_date IS NOT NULL GROUP BY ALL HAVING peak IS NOT NULL),
years AS (
    SELECT county_fips, year(reading_date) AS year, count(*) AS monitor_days, median(peak) AS monitor_median
    FROM days GROUP BY ALL),
paired AS (SELECT years.*, aqi_median FROM years LEFT JOIN {{county_year_observed}} USING (county_fips, year)),
line AS (
    SELECT regr_intercept(aqi_median, monitor_median) AS intercept, regr_slope(aqi_median, monitor_median) AS slope
    FROM paired WHERE aqi_median IS NOT NULL HAVING count(DISTINCT monitor_median) > 1)
SELECT paired.*, intercept + slope * monitor_median AS calibrated_aqi FROM paired LEFT JOIN line ON true
