SELECT site_id, coalesce(list(measure ORDER BY ordinal) FILTER (n > 1), []) AS kept,
       coalesce(list(measure ORDER BY ordinal) FILTER (n = 1), []) AS constant,
       coalesce(list(measure ORDER BY ordinal) FILTER (n = 0), []) AS absent
FROM (SELECT site_id, measure, count(DISTINCT value) AS n FROM {{reading_values}} WHERE site_id IS NOT NULL GROUP BY ALL)
JOIN {{reading_measures}} USING (measure) GROUP BY site_id
