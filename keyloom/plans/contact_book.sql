-- Per name, all emails and all phones of the valid contact lines, sorted.
WITH e AS (
  SELECT split_part(s, ',', 1) AS name, split_part(s, ',', 2) AS value FROM (
    SELECT rtrim(line, ',') AS s FROM (SELECT DISTINCT line_id, line FROM email_lines))
  WHERE strpos(s, ',') > 0),
p AS (
  SELECT split_part(s, ',', 1) AS name, split_part(s, ',', 2) AS value FROM (
    SELECT rtrim(line, ',') AS s FROM (SELECT DISTINCT line_id, line FROM phone_lines))
  WHERE strpos(s, ',') > 0),
u AS (SELECT name, value, 0 AS side FROM e UNION ALL SELECT name, value, 1 AS side FROM p)
SELECT name,
  COALESCE(list(value ORDER BY value) FILTER (WHERE side = 0), []) AS emails,
  COALESCE(list(value ORDER BY value) FILTER (WHERE side = 1), []) AS phones
FROM u GROUP BY name
