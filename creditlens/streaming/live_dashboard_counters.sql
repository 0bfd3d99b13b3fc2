-- Clicks per page, discount per user and spend per age band over all decodable messages.
WITH click_msg AS (
    SELECT DISTINCT ON ("partition", "offset") * FROM click_messages
), click_split AS (
    SELECT "partition", "offset", key, msg_time,
           list_transform(string_split(value, ','), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))) AS p
    FROM click_msg
), clicks AS (
    SELECT "partition", "offset", key AS uid,
           try_strptime(p[1], '%Y-%m-%d %H:%M:%S') AS click_time, p[2] AS pid, msg_time
    FROM click_split
    WHERE key IS NOT NULL AND len(p) = 2
      AND regexp_full_match(p[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(p[1], '%Y-%m-%d %H:%M:%S') IS NOT NULL
      AND regexp_full_match(p[2], '[0-9]+')
), msg AS (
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
SELECT 'app::users::click' AS namespace, 'click' || pid AS key, count(*)::DECIMAL(38,10) AS value FROM clicks GROUP BY pid
UNION ALL
SELECT 'app::users::order', uid, sum(discount)::DECIMAL(38,10) FROM orders GROUP BY uid
UNION ALL
SELECT 'app::users::spend', 'buy' || cast(u.age AS VARCHAR), sum(o.price * coalesce(o.qty, 1))::DECIMAL(38,10)
FROM orders o JOIN users u ON o.uid = u.uid
WHERE coalesce(o.qty, 1) > 0 AND u.age IS NOT NULL
GROUP BY u.age
