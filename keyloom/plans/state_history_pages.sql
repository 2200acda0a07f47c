-- Per state, pages of 100 messages in order of arrival.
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
, ranked AS (
  SELECT *, (row_number() OVER (PARTITION BY state ORDER BY publish_time, message_id) - 1) // 100 + 1 AS page FROM v)
SELECT state, page, list(message_id ORDER BY publish_time, message_id) AS message_ids,
       list(first_name ORDER BY publish_time, message_id) AS first_names,
       list(product ORDER BY publish_time, message_id) AS products,
       list(city ORDER BY publish_time, message_id) AS cities
FROM ranked GROUP BY state, page
