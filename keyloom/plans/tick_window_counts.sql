-- Ticks per source and 1-second window.
WITH t AS (SELECT DISTINCT tick_id, source, ts FROM seq_ticks WHERE ts IS NOT NULL)
SELECT source, time_bucket(INTERVAL 1 SECOND, ts) AS window_start, time_bucket(INTERVAL 1 SECOND, ts) + INTERVAL 1 SECOND AS window_end, COUNT(*) AS ticks FROM t GROUP BY ALL
