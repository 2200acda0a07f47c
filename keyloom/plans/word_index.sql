-- Words by file, with their number and the first line that holds them.
WITH files AS (SELECT DISTINCT file_id, path, body FROM text_files WHERE body IS NOT NULL),
sp AS (SELECT file_id, path, regexp_split_to_array(body, '\r\n|\r|\n') AS p FROM files),
ls AS (
  SELECT file_id, path,
         CASE WHEN p[len(p)] = '' THEN list_slice(p, 1, len(p) - 1) ELSE p END AS l
  FROM sp),
lines AS (SELECT file_id, path, unnest(l) AS line, CAST(generate_subscripts(l, 1) AS INTEGER) AS line_no FROM ls),
words AS (SELECT file_id, line_no, unnest(regexp_extract_all(line, '[^ \t\n\x0B\f\r]+')) AS word FROM lines)
SELECT word, file_id, COUNT(*) AS occurrences, MIN(line_no) AS first_line FROM words GROUP BY word, file_id
