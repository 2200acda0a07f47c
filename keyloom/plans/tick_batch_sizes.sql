-- Sizes of batches of up to 100 ticks per source and 1-second window.
WITH t AS (SELECT DISTINCT tick_id, source, ts FROM seq_ticks WHERE ts IS NOT NULL)
SELECT source, window_start, CAST(COUNT(*) AS INTEGER) AS size FROM (SELECT source, time_bucket(INTERVAL 1 SECOND, ts) AS window_start, (row_number() OVER (PARTITION BY source, time_bucket(INTERVAL 1 SECOND, ts) ORDER BY tick_id) - 1) // 100 AS b FROM t) GROUP BY source, window_start, b
