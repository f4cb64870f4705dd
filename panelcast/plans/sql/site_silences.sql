WITH signs AS (SELECT DISTINCT site_id, received_at FROM pollution_readings WHERE site_id IS NOT NULL)
SELECT *, if(returned_at IS NULL, 'silent', 'returned') AS status
FROM (SELECT site_id, received_at AS last_heard_at, received_at + INTERVAL 60 DAYS AS alert_at,
             lead(received_at) OVER (PARTITION BY site_id ORDER BY received_at) AS returned_at FROM signs)
WHERE coalesce(returned_at, (SELECT max(received_at) FROM pollution_readings)) > alert_at
