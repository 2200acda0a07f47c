-- Per source, panes opening at a tick and holding ticks in [t, t + 10 minutes).
WITH RECURSIVE t AS (SELECT DISTINCT tick_id, source, ts FROM seq_ticks WHERE ts IS NOT NULL),
panes(source, s) AS (
  SELECT source, min(ts) FROM t GROUP BY source
  UNION ALL
  SELECT p.source, (SELECT min(x.ts) FROM t x WHERE x.source = p.source AND x.ts >= p.s + INTERVAL 10 MINUTE)
  FROM panes p WHERE p.s IS NOT NULL),
starts AS (SELECT source, s FROM panes WHERE s IS NOT NULL)
SELECT p.source, p.s AS pane_start, p.s + INTERVAL 10 MINUTE AS pane_end, list(t.tick_id ORDER BY t.tick_id) AS tick_ids
FROM starts p JOIN t ON t.source = p.source AND t.ts >= p.s AND t.ts < p.s + INTERVAL 10 MINUTE
GROUP BY p.source, p.s
