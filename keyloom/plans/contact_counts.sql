-- Per name, the number of valid email lines and valid phone lines.
WITH e AS (
  SELECT split_part(s, ',', 1) AS name FROM (
    SELECT rtrim(line, ',') AS s FROM (SELECT DISTINCT line_id, line FROM email_lines))
  WHERE strpos(s, ',') > 0),
p AS (
  SELECT split_part(s, ',', 1) AS name FROM (
    SELECT rtrim(line, ',') AS s FROM (SELECT DISTINCT line_id, line FROM phone_lines))
  WHERE strpos(s, ',') > 0),
u AS (SELECT name, 0 AS side FROM e UNION ALL SELECT name, 1 AS side FROM p)
SELECT name, COUNT(*) FILTER (WHERE side = 0) AS emails, COUNT(*) FILTER (WHERE side = 1) AS phones
FROM u GROUP BY name
