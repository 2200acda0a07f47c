-- One row per distinct valid payload, with its first message and how often it was sent.
-- DuckDB keeps the first of repeated JSON keys where the library keeps the last;
-- the stored messages repeat no key, so both agree on them.
WITH m AS (SELECT DISTINCT message_id, publish_time, payload FROM txn_messages),
t AS (SELECT message_id, publish_time, payload, try(decode(payload)) AS s FROM m),
o AS (
  SELECT message_id, publish_time, payload, s,
         CASE WHEN s IS NULL OR NOT json_valid(s) THEN 'not_json'
              WHEN json_type(s) <> 'OBJECT' THEN 'not_object'
              WHEN json_exists(s, '$.first_name') AND json_exists(s, '$.state')
                   AND json_exists(s, '$.product') AND json_exists(s, '$.city') THEN 'valid'
              ELSE 'missing_field' END AS outcome
  FROM t),
v AS (
  SELECT message_id, publish_time, payload,
         COALESCE(json_extract_string(s, '$.first_name'), 'null') AS first_name,
         COALESCE(json_extract_string(s, '$.state'), 'null') AS state,
         COALESCE(json_extract_string(s, '$.product'), 'null') AS product,
         COALESCE(json_extract_string(s, '$.city'), 'null') AS city,
         CASE WHEN json_type(s, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(s, '$.amount') AS DOUBLE) END AS amount
  FROM o WHERE outcome = 'valid'),
r AS (
  SELECT *, COUNT(*) OVER (PARTITION BY payload) AS sends,
         row_number() OVER (PARTITION BY payload ORDER BY publish_time, message_id) AS n
  FROM v)
SELECT message_id, publish_time, sends, first_name, state, product, city, amount FROM r WHERE n = 1
