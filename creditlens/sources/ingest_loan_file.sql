-- Loan export lines that parse strictly, typed.
WITH lines AS (
    SELECT path, line_no, line, list_transform(string_split(line, ','), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))) AS p
    FROM csv_lines
    WHERE starts_with(path, 't_loan/')
), kept AS (
    SELECT * FROM lines
    WHERE trim(line, ' ' || chr(9) || chr(13) || chr(10)) <> '' AND array_to_string(p, ',') <> 'uid,loan_time,loan_amount,plannum'
)
SELECT path, line_no, p[1] AS uid, try_strptime(nullif(p[2], ''), '%Y-%m-%d %H:%M:%S') AS loan_time,
       try_cast(p[3] AS DECIMAL(20,10)) AS loan_amount, try_cast(nullif(p[4], '') AS INTEGER) AS plannum
FROM kept
WHERE len(p) = 4 AND p[1] <> '' AND p[3] <> '' AND NOT list_has_any(p, ['NA', '-', 'null', 'n/a', '?'])
  AND (p[2] = '' OR (regexp_full_match(p[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(p[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL)) AND (p[3] = '' OR (regexp_full_match(p[3], '[+-]?([0-9]+(\.[0-9]{0,10})?|\.[0-9]{1,10})') AND try_cast(p[3] AS DECIMAL(20,10)) IS NOT NULL)) AND (p[4] = '' OR (regexp_full_match(p[4], '[+-]?[0-9]+') AND try_cast(p[4] AS INTEGER) IS NOT NULL))
