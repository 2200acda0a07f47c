-- Every valid distinct contact line of both tables, tagged by its table.
SELECT 'email' AS source, line_id, split_part(s, ',', 1) AS name, split_part(s, ',', 2) AS value
FROM (SELECT line_id, rtrim(line, ',') AS s FROM (SELECT DISTINCT line_id, line FROM email_lines))
WHERE strpos(s, ',') > 0
UNION ALL
SELECT 'phone' AS source, line_id, split_part(s, ',', 1) AS name, split_part(s, ',', 2) AS value
FROM (SELECT line_id, rtrim(line, ',') AS s FROM (SELECT DISTINCT line_id, line FROM phone_lines))
WHERE strpos(s, ',') > 0
