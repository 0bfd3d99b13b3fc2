-- Per-user comparison over export lines: loans above 20 and spend above loans.
WITH order_lines AS (
    SELECT path, line_no, line, list_transform(string_split(line, ','), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))) AS p
    FROM csv_lines
    WHERE starts_with(path, 't_order/')
), order_kept AS (
    SELECT * FROM order_lines
    WHERE trim(line, ' ' || chr(9) || chr(13) || chr(10)) <> '' AND array_to_string(p, ',') <> 'uid,buy_time,price,qty,cate_id,discount'
), orders_parsed AS (
    SELECT p[1] AS uid,
           CASE WHEN p[3] = '' THEN 0 WHEN regexp_full_match(p[3], '[+-]?([0-9]+(\.[0-9]{0,10})?|\.[0-9]{1,10})') THEN try_cast(p[3] AS DECIMAL(20,10)) END AS price,
           CASE WHEN p[4] = '' THEN 0 WHEN regexp_full_match(p[4], '[+-]?[0-9]+') THEN try_cast(p[4] AS INTEGER) END AS qty,
           CASE WHEN p[6] = '' THEN 0 WHEN regexp_full_match(p[6], '[+-]?([0-9]+(\.[0-9]{0,10})?|\.[0-9]{1,10})') THEN try_cast(p[6] AS DECIMAL(20,10)) END AS discount
    FROM order_kept
    WHERE len(p) >= 6 AND p[1] <> ''
), spend AS (
    SELECT uid, sum(price * qty) AS price_sum FROM orders_parsed
    WHERE price IS NOT NULL AND qty IS NOT NULL AND discount IS NOT NULL GROUP BY uid
), loan_lines AS (
    SELECT list_transform(string_split(line, ','), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))) AS p, line
    FROM csv_lines WHERE starts_with(path, 't_loan/')
), loans_parsed AS (
    SELECT p[1] AS uid, CASE WHEN regexp_full_match(p[3], '[+-]?([0-9]+(\.[0-9]{0,10})?|\.[0-9]{1,10})') THEN try_cast(p[3] AS DECIMAL(20,10)) END AS loan_amount
    FROM loan_lines
    WHERE trim(line, ' ' || chr(9) || chr(13) || chr(10)) <> '' AND array_to_string(p, ',') <> 'uid,loan_time,loan_amount,plannum'
      AND len(p) >= 4 AND p[1] <> ''
), borrowed AS (
    SELECT uid, sum(loan_amount) AS loan_amount_sum FROM loans_parsed WHERE loan_amount IS NOT NULL GROUP BY uid
)
SELECT s.uid, s.price_sum, b.loan_amount_sum
FROM spend s JOIN borrowed b ON s.uid = b.uid
WHERE b.loan_amount_sum > 20 AND s.price_sum > b.loan_amount_sum
