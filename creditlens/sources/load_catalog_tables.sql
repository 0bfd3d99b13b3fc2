-- Row count of each warehouse table after a full load.
SELECT 'users' AS table_name, count(*) AS row_count FROM users
UNION ALL SELECT 'purchases', count(*) FROM purchases
UNION ALL SELECT 'loans', count(*) FROM loans
UNION ALL SELECT 'page_clicks', count(*) FROM page_clicks
UNION ALL SELECT 'loan_sums', count(*) FROM loan_sums
