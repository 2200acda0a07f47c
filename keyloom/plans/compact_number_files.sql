-- Valid records by the UTC date on which their file was written.
WITH files AS (SELECT DISTINCT file_id, CAST(written_at AS DATE) AS day, body FROM number_files WHERE body IS NOT NULL),
parts AS (SELECT file_id, day, string_split(body, ',' || chr(10)) AS p FROM files),
recs AS (
  SELECT file_id, day,
         CASE WHEN p[len(p)] = '' THEN list_slice(p, 1, len(p) - 1) ELSE p END AS r
  FROM parts),
x AS (SELECT file_id, day, unnest(r) AS record, generate_subscripts(r, 1) AS record_no FROM recs),
v AS (
  SELECT file_id, day, record_no, record,
         CASE WHEN regexp_full_match(record, '[+-]?[0-9]+') THEN TRY_CAST(record AS BIGINT) END AS n
  FROM x),
valid AS (SELECT * FROM v WHERE n BETWEEN -2147483648 AND 2147483647)
SELECT day, CAST(n AS INTEGER) AS value FROM valid
