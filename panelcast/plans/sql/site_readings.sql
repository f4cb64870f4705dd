SELECT * FROM {{clean_readings}} WHERE site_id IS NOT NULL AND reading_date IS NOT NULL
