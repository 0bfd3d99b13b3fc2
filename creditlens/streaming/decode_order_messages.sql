-- Decodable order messages, one per (partition, offset).
WITH msg AS (
    SELECT DISTINCT ON ("partition", "offset") * FROM order_messages
), split AS (
    SELECT "partition", "offset", key, msg_time,
           list_transform(string_split(value, ','), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))) AS p
    FROM msg
), orders AS (
    SELECT "partition", "offset", key AS uid,
           try_cast(p[2] AS DECIMAL(20,10)) AS price,
           try_cast(p[3] AS DECIMAL(20,10)) AS discount,
           CASE WHEN len(p) = 4 THEN try_cast(p[4] AS INTEGER) END AS qty,
           msg_time
    FROM split
    WHERE key IS NOT NULL AND len(p) IN (3, 4) AND p[1] <> ''
      AND regexp_full_match(p[2], '[+-]?([0-9]+(\.[0-9]{0,10})?|\.[0-9]{1,10})') AND try_cast(p[2] AS DECIMAL(20,10)) IS NOT NULL
      AND regexp_full_match(p[3], '[+-]?([0-9]+(\.[0-9]{0,10})?|\.[0-9]{1,10})') AND try_cast(p[3] AS DECIMAL(20,10)) IS NOT NULL
      AND (len(p) = 3 OR (regexp_full_match(p[4], '[+-]?[0-9]+') AND try_cast(p[4] AS INTEGER) IS NOT NULL))
)
SELECT "partition", "offset", uid, price, discount, qty, msg_time FROM orders
