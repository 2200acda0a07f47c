-- Sizes of batches of up to 100 ticks per hour, all under one key.
WITH t AS (SELECT DISTINCT tick_id, ts FROM seq_ticks WHERE ts IS NOT NULL),
r AS (
  SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start,
         (row_number() OVER (PARTITION BY time_bucket(INTERVAL 1 HOUR, ts) ORDER BY tick_id) - 1) // 100 AS b
  FROM t)
SELECT '000' AS key, window_start, CAST(COUNT(*) AS INTEGER) AS size FROM r GROUP BY window_start, b
