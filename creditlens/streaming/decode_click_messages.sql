-- Decodable click messages, one per (partition, offset).
WITH msg AS (
    SELECT DISTINCT ON ("partition", "offset") * FROM click_messages
), split AS (
    SELECT "partition", "offset", key, msg_time,
           list_transform(string_split(value, ','), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))) AS p
    FROM msg
), clicks AS (
    SELECT "partition", "offset", key AS uid,
           try_strptime(p[1], '%Y-%m-%d %H:%M:%S') AS click_time, p[2] AS pid, msg_time
    FROM split
    WHERE key IS NOT NULL AND len(p) = 2
      AND regexp_full_match(p[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(p[1], '%Y-%m-%d %H:%M:%S') IS NOT NULL
      AND regexp_full_match(p[2], '[0-9]+')
)
SELECT "partition", "offset", uid, click_time, pid, msg_time FROM clicks
