-- The latest tick of every source, ties to the largest tick_id.
SELECT DISTINCT source, tick_id, seq, ts FROM seq_ticks WHERE ts IS NOT NULL
QUALIFY rank() OVER (PARTITION BY source ORDER BY ts DESC, tick_id DESC) = 1
