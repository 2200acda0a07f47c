-- Names found among valid lines of exactly one of the two contact tables.
WITH e AS (
  SELECT DISTINCT split_part(s, ',', 1) AS name FROM (
    SELECT rtrim(line, ',') AS s FROM email_lines) WHERE strpos(s, ',') > 0),
p AS (
  SELECT DISTINCT split_part(s, ',', 1) AS name FROM (
    SELECT rtrim(line, ',') AS s FROM phone_lines) WHERE strpos(s, ',') > 0)
SELECT name, 'phone' AS missing FROM e WHERE name NOT IN (SELECT name FROM p)
UNION ALL
SELECT name, 'email' AS missing FROM p WHERE name NOT IN (SELECT name FROM e)
