-- Valid distinct key,value lines as typed rows.
WITH lines AS (SELECT DISTINCT line_id, path, line_no, line FROM keyed_lines),
stripped AS (SELECT line_id, path, line_no, rtrim(line, ',') AS s FROM lines),
pairs AS (
  SELECT line_id, path, line_no, split_part(s, ',', 1) AS key, split_part(s, ',', 2) AS v
  FROM stripped WHERE strpos(s, ',') > 0),
valid AS (
  SELECT line_id, path, line_no, key, TRY_CAST(v AS BIGINT) AS n FROM pairs
  WHERE regexp_full_match(v, '[+-]?[0-9]+'))
SELECT line_id, path, line_no, key, CAST(n AS INTEGER) AS value
FROM valid WHERE n BETWEEN -2147483648 AND 2147483647
