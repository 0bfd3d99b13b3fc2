-- Activation horizon labels in report order with their user counts, as two aligned lists.
WITH horizons AS (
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
), ordered AS (
    SELECT h.after, h.n_user, o.i
    FROM horizons h JOIN (VALUES ('3day', 1), ('7day', 2), ('1month', 3), ('2month', 4), ('3month', 5)) o(after, i)
      ON h.after = o.after
)
SELECT list(after ORDER BY i) AS labels, list(n_user ORDER BY i) AS counts FROM ordered
