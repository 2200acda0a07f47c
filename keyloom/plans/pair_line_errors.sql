-- Valid and invalid distinct line counts per pair-line table and path.
WITH keyed AS (
  SELECT 'keyed' AS source, path,
         strpos(rtrim(line, ','), ',') > 0
         AND regexp_full_match(split_part(rtrim(line, ','), ',', 2), '[+-]?[0-9]+')
         AND COALESCE(TRY_CAST(split_part(rtrim(line, ','), ',', 2) AS BIGINT)
                      BETWEEN -2147483648 AND 2147483647, false) AS ok
  FROM (SELECT DISTINCT line_id, path, line FROM keyed_lines)),
email AS (
  SELECT 'email' AS source, path, strpos(rtrim(line, ','), ',') > 0 AS ok
  FROM (SELECT DISTINCT line_id, path, line FROM email_lines)),
phone AS (
  SELECT 'phone' AS source, path, strpos(rtrim(line, ','), ',') > 0 AS ok
  FROM (SELECT DISTINCT line_id, path, line FROM phone_lines)),
allrows AS (SELECT * FROM keyed UNION ALL SELECT * FROM email UNION ALL SELECT * FROM phone)
SELECT source, path, COUNT(*) FILTER (WHERE ok) AS valid, COUNT(*) FILTER (WHERE NOT ok) AS invalid
FROM allrows GROUP BY source, path
