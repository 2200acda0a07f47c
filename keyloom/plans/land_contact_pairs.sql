-- Valid distinct contact lines of both tables as typed rows.
SELECT 'email' AS kind, line_id, path, line_no, split_part(s, ',', 1) AS name,
       split_part(s, ',', 2) AS value
FROM (SELECT line_id, path, line_no, rtrim(line, ',') AS s
      FROM (SELECT DISTINCT line_id, path, line_no, line FROM email_lines))
WHERE strpos(s, ',') > 0
UNION ALL
SELECT 'phone' AS kind, line_id, path, line_no, split_part(s, ',', 1) AS name,
       split_part(s, ',', 2) AS value
FROM (SELECT line_id, path, line_no, rtrim(line, ',') AS s
      FROM (SELECT DISTINCT line_id, path, line_no, line FROM phone_lines))
WHERE strpos(s, ',') > 0
