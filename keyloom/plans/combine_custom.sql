-- User mean aggregate per key over valid key,value lines (equals the plain mean).
WITH lines AS (SELECT DISTINCT line_id, line FROM keyed_lines),
stripped AS (SELECT line_id, rtrim(line, ',') AS s FROM lines),
pairs AS (
  SELECT line_id, split_part(s, ',', 1) AS key, split_part(s, ',', 2) AS v
  FROM stripped WHERE strpos(s, ',') > 0),
valid AS (
  SELECT line_id, key, TRY_CAST(v AS BIGINT) AS n FROM pairs
  WHERE regexp_full_match(v, '[+-]?[0-9]+'))
SELECT key, CAST(SUM(n) AS DOUBLE) / COUNT(*) AS result
FROM valid WHERE n BETWEEN -2147483648 AND 2147483647
GROUP BY key
