-- Every token of every line with its position.
WITH files AS (SELECT DISTINCT file_id, path, body FROM text_files WHERE body IS NOT NULL),
sp AS (SELECT file_id, path, regexp_split_to_array(body, '\r\n|\r|\n') AS p FROM files),
ls AS (
  SELECT file_id, path,
         CASE WHEN p[len(p)] = '' THEN list_slice(p, 1, len(p) - 1) ELSE p END AS l
  FROM sp),
lines AS (SELECT file_id, path, unnest(l) AS line, CAST(generate_subscripts(l, 1) AS INTEGER) AS line_no FROM ls),
tok AS (
  SELECT file_id, path, line_no, line,
         CAST(CASE WHEN line = '' THEN 1
              ELSE len(regexp_extract_all(line, '[^ \t\n\x0B\f\r]+'))
                   + CASE WHEN regexp_matches(line, '^[ \t\n\x0B\f\r]+[^ \t\n\x0B\f\r]') THEN 1 ELSE 0 END
              END AS INTEGER) AS tokens
  FROM lines),
routed AS (
  SELECT file_id, line_no, line,
         CASE WHEN contains(line, 'God') THEN 'good' WHEN contains(line, 'Jesus') THEN 'good'
              WHEN contains(line, 'Judas') THEN 'bad' END AS route
  FROM lines)
SELECT file_id, line_no, CAST(generate_subscripts(t, 1) AS INTEGER) AS token_no, unnest(t) AS token FROM (SELECT file_id, line_no, regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') AS t FROM lines)
