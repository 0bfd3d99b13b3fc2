-- The three offline analyses in the wide tagged layout.
SELECT age, sex, cast(NULL AS VARCHAR) AS loan_start, cast(NULL AS BIGINT) AS count_value,
       -- Whole units of the tenth decimal, halves away from zero: a floating-point mean can miss a half.
       cast(cast(sign(total) * ((2 * abs(total) + n) // (2 * n)) AS DECIMAL(20,0)) * 0.0000000001 AS DECIMAL(20,10)) AS avg_value,
       max_value, min_value, '1' AS type
FROM (
    SELECT u.age, u.sex, count(*) AS n, sum(cast(l.loan_amount * 10000000000 AS HUGEINT)) AS total,
           max(l.loan_amount) AS max_value, min(l.loan_amount) AS min_value
    FROM loans l JOIN users u ON l.uid = u.uid
    GROUP BY u.age, u.sex
)
UNION ALL
SELECT NULL, NULL, after, n_user, NULL, NULL, NULL, '2' FROM (
    SELECT '3day' AS after, count(DISTINCT u.uid) AS n_user
    FROM users u JOIN loans l ON u.uid = l.uid
    WHERE u.active_date IS NOT NULL AND l.loan_time IS NOT NULL
      AND cast(l.loan_time AS date) <= cast(u.active_date + INTERVAL 3 DAY AS date)
    UNION ALL
    SELECT '7day' AS after, count(DISTINCT u.uid) AS n_user
    FROM users u JOIN loans l ON u.uid = l.uid
    WHERE u.active_date IS NOT NULL AND l.loan_time IS NOT NULL
      AND cast(l.loan_time AS date) <= cast(u.active_date + INTERVAL 7 DAY AS date)
    UNION ALL
    SELECT '1month' AS after, count(DISTINCT u.uid) AS n_user
    FROM users u JOIN loans l ON u.uid = l.uid
    WHERE u.active_date IS NOT NULL AND l.loan_time IS NOT NULL
      AND cast(l.loan_time AS date) <= cast(u.active_date + INTERVAL 1 MONTH AS date)
    UNION ALL
    SELECT '2month' AS after, count(DISTINCT u.uid) AS n_user
    FROM users u JOIN loans l ON u.uid = l.uid
    WHERE u.active_date IS NOT NULL AND l.loan_time IS NOT NULL
      AND cast(l.loan_time AS date) <= cast(u.active_date + INTERVAL 2 MONTH AS date)
    UNION ALL
    SELECT '3month' AS after, count(DISTINCT u.uid) AS n_user
    FROM users u JOIN loans l ON u.uid = l.uid
    WHERE u.active_date IS NOT NULL AND l.loan_time IS NOT NULL
      AND cast(l.loan_time AS date) <= cast(u.active_date + INTERVAL 3 MONTH AS date)
)
UNION ALL
SELECT age, sex, NULL, count_value, NULL, NULL, NULL, '3' FROM (
    SELECT age, sex, count(*) AS count_value
    FROM users
    WHERE uid NOT IN (SELECT uid FROM purchases WHERE discount > 0)
      AND uid NOT IN (SELECT uid FROM loans WHERE loan_amount > 0)
    GROUP BY age, sex
)
