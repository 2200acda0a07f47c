-- Valid messages per state and 10-minute digest pane.
-- DuckDB keeps the first of repeated JSON keys where the library keeps the last;
-- the stored messages repeat no key, so both agree on them.
WITH m AS (SELECT DISTINCT message_id, publish_time, payload FROM txn_messages),
t AS (SELECT message_id, publish_time, try(decode(payload)) AS s FROM m),
o AS (
  SELECT message_id, publish_time, s,
         CASE WHEN s IS NULL OR NOT json_valid(s) THEN 'not_json'
              WHEN json_type(s) <> 'OBJECT' THEN 'not_object'
              WHEN json_exists(s, '$.first_name') AND json_exists(s, '$.state')
                   AND json_exists(s, '$.product') AND json_exists(s, '$.city') THEN 'valid'
              ELSE 'missing_field' END AS outcome
  FROM t),
v AS (
  SELECT message_id, publish_time,
         COALESCE(json_extract_string(s, '$.first_name'), 'null') AS first_name,
         COALESCE(json_extract_string(s, '$.state'), 'null') AS state,
         COALESCE(json_extract_string(s, '$.product'), 'null') AS product,
         COALESCE(json_extract_string(s, '$.city'), 'null') AS city,
         CASE WHEN json_type(s, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(s, '$.amount') AS DOUBLE) END AS amount
  FROM o WHERE outcome = 'valid')
, starts AS (
  WITH RECURSIVE p(state, s) AS (
    SELECT state, min(publish_time) FROM v GROUP BY state
    UNION ALL
    SELECT p.state, (SELECT min(x.publish_time) FROM v x
                     WHERE x.state = p.state AND x.publish_time >= p.s + INTERVAL 10 MINUTE)
    FROM p WHERE p.s IS NOT NULL)
  SELECT state, s FROM p WHERE s IS NOT NULL),
assigned AS (
  SELECT v.*, st.s AS pane_start FROM v JOIN starts st
    ON v.state = st.state AND v.publish_time >= st.s AND v.publish_time < st.s + INTERVAL 10 MINUTE)
SELECT state, pane_start, COUNT(*) AS messages FROM assigned GROUP BY state, pane_start
