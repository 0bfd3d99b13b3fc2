-- User export lines that parse strictly, typed.
WITH lines AS (
    SELECT path, line_no, line, list_transform(string_split(line, ','), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))) AS p
    FROM csv_lines
    WHERE starts_with(path, 't_user/')
), kept AS (
    SELECT * FROM lines
    WHERE trim(line, ' ' || chr(9) || chr(13) || chr(10)) <> '' AND array_to_string(p, ',') <> 'uid,age,sex,active_date,limit'
)
SELECT path, line_no, p[1] AS uid, try_cast(nullif(p[2], '') AS INTEGER) AS age, nullif(p[3], '') AS sex,
       cast(try_strptime(nullif(p[4], ''), '%Y-%m-%d') AS DATE) AS active_date,
       try_cast(nullif(p[5], '') AS DECIMAL(20,10)) AS limit_amt
FROM kept
WHERE len(p) = 5 AND p[1] <> '' AND NOT list_has_any(p, ['NA', '-', 'null', 'n/a', '?'])
  AND (p[2] = '' OR (regexp_full_match(p[2], '[+-]?[0-9]+') AND try_cast(p[2] AS INTEGER) IS NOT NULL)) AND (p[4] = '' OR (regexp_full_match(p[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(p[4], '%Y-%m-%d') IS NOT NULL)) AND (p[5] = '' OR (regexp_full_match(p[5], '[+-]?([0-9]+(\.[0-9]{0,10})?|\.[0-9]{1,10})') AND try_cast(p[5] AS DECIMAL(20,10)) IS NOT NULL))
