-- Even valid records of the number files, plus 10.
WITH files AS (SELECT DISTINCT file_id, path, body FROM number_files WHERE body IS NOT NULL),
parts AS (SELECT file_id, path, string_split(body, ',' || chr(10)) AS p FROM files),
recs AS (
  SELECT file_id, path,
         CASE WHEN p[len(p)] = '' THEN list_slice(p, 1, len(p) - 1) ELSE p END AS r
  FROM parts),
x AS (SELECT file_id, path, unnest(r) AS record, generate_subscripts(r, 1) AS record_no FROM recs),
v AS (
  SELECT file_id, path, record_no, record,
         CASE WHEN regexp_full_match(record, '[+-]?[0-9]+') THEN TRY_CAST(record AS BIGINT) END AS n
  FROM x),
valid AS (SELECT * FROM v WHERE n BETWEEN -2147483648 AND 2147483647)
SELECT file_id, CAST(record_no AS INTEGER) AS record_no, n + 10 AS value FROM valid WHERE n % 2 = 0
