-- Per source and hour from its first to its last tick; an hour without ticks repeats the value before it.
WITH t AS (SELECT DISTINCT tick_id, source, seq, ts, time_bucket(INTERVAL 1 HOUR, ts) AS hour FROM seq_ticks WHERE ts IS NOT NULL AND seq IS NOT NULL),
h AS (SELECT source, hour, COUNT(*) AS ticks, arg_min(seq, (ts, tick_id)) AS f, MAX(seq) AS hi, MIN(seq) AS lo, arg_max(seq, (ts, tick_id)) AS l FROM t GROUP BY ALL),
hours AS (SELECT source, unnest(generate_series(MIN(hour), MAX(hour), INTERVAL 1 HOUR)) AS hour FROM h GROUP BY source)
SELECT s.source, s.hour, CASE WHEN h.hour = s.hour THEN ticks ELSE 0 END AS ticks, CASE WHEN h.hour = s.hour THEN f ELSE l END AS first_value,
       CASE WHEN h.hour = s.hour THEN hi ELSE l END AS highest, CASE WHEN h.hour = s.hour THEN lo ELSE l END AS lowest, l AS last_value
FROM hours s ASOF JOIN h ON s.source = h.source AND s.hour >= h.hour
