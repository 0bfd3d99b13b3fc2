-- Repeated rows, missing values and unknown users of each warehouse table.
SELECT 'users' AS table_name, count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM users)) AS n_repeated,
       count(*) FILTER (uid IS NULL OR age IS NULL OR sex IS NULL OR active_date IS NULL OR limit_amt IS NULL) AS n_with_null,
       0 AS n_unknown_user,
       (SELECT count(*) FROM (SELECT uid FROM (SELECT DISTINCT * FROM users) GROUP BY uid HAVING count(*) > 1)) AS n_conflicting_uid
FROM users
UNION ALL
SELECT 'purchases' AS table_name, count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)) AS n_repeated,
       count(*) FILTER (uid IS NULL OR buy_time IS NULL OR price IS NULL OR qty IS NULL OR cate_id IS NULL OR discount IS NULL) AS n_with_null,
       (SELECT count(*) FROM purchases t WHERE uid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.uid = t.uid)) AS n_unknown_user,
       0 AS n_conflicting_uid
FROM purchases
UNION ALL
SELECT 'loans' AS table_name, count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loans)) AS n_repeated,
       count(*) FILTER (uid IS NULL OR loan_time IS NULL OR loan_amount IS NULL OR plannum IS NULL) AS n_with_null,
       (SELECT count(*) FROM loans t WHERE uid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.uid = t.uid)) AS n_unknown_user,
       0 AS n_conflicting_uid
FROM loans
UNION ALL
SELECT 'page_clicks' AS table_name, count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM page_clicks)) AS n_repeated,
       count(*) FILTER (uid IS NULL OR click_time IS NULL OR pid IS NULL OR param IS NULL) AS n_with_null,
       (SELECT count(*) FROM page_clicks t WHERE uid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.uid = t.uid)) AS n_unknown_user,
       0 AS n_conflicting_uid
FROM page_clicks
UNION ALL
SELECT 'loan_sums' AS table_name, count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_sums)) AS n_repeated,
       count(*) FILTER (uid IS NULL OR month IS NULL OR loan_sum IS NULL) AS n_with_null,
       (SELECT count(*) FROM loan_sums t WHERE uid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.uid = t.uid)) AS n_unknown_user,
       0 AS n_conflicting_uid
FROM loan_sums
