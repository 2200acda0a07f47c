-- Messages and amounts per day, state and product, with subtotals.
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
         CASE WHEN json_type(s, '$.tr_time_str') = 'VARCHAR' THEN json_extract_string(s, '$.tr_time_str') END AS sent,
         CASE WHEN json_type(s, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(s, '$.amount') AS DOUBLE) END AS amount
  FROM o WHERE outcome = 'valid'),
d AS (
  SELECT *, CASE WHEN regexp_full_match(sent, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN CAST(TRY_CAST(sent AS TIMESTAMP) AS DATE) END AS day
  FROM v)
SELECT CASE GROUPING(day, state, product) WHEN 0 THEN 'product' WHEN 1 THEN 'state' WHEN 3 THEN 'day' ELSE 'all' END AS level,
       day, state, product, COUNT(*) AS messages, COALESCE(SUM(amount), 0.0) AS amount_total
FROM d GROUP BY ROLLUP (day, state, product)
