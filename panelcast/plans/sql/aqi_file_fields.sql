-- Every non-empty line with its unquoted fields; null for a wrongly quoted line.
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(line, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') THEN
            [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
             FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] END AS fields
FROM aqi_file_lines WHERE line <> ''
