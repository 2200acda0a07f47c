-- BM25 of three searches over all files that have words.
WITH files AS (SELECT DISTINCT file_id, body FROM text_files),
w AS (SELECT file_id, regexp_extract_all(body, '[^ \t\n\x0B\f\r]+') AS words FROM files WHERE body IS NOT NULL),
f AS (SELECT file_id, words, len(words) AS length FROM w WHERE len(words) > 0),
totals AS (SELECT COUNT(*) AS files, AVG(length) AS mean FROM f),
terms(search, word) AS (VALUES ('God', 'God'), ('Jesus', 'Jesus'), ('God Jesus Judas', 'God'), ('God Jesus Judas', 'Jesus'), ('God Jesus Judas', 'Judas')),
counts AS (SELECT file_id, length, word, COUNT(*) AS f FROM (SELECT file_id, length, unnest(words) AS word FROM f) GROUP BY ALL),
holders AS (SELECT word, COUNT(*) AS n FROM counts GROUP BY word)
SELECT search, file_id, SUM(ln(1 + (files - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean)) AS score
FROM terms JOIN counts USING (word) JOIN holders USING (word), totals GROUP BY search, file_id
