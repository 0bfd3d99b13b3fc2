-- Never-discounted, never-borrowing users per age band with one series per sex, '-' for gaps.
WITH counts AS (
    SELECT age, sex, count(*) AS count_value
    FROM users
    WHERE uid NOT IN (SELECT uid FROM purchases WHERE discount > 0)
      AND uid NOT IN (SELECT uid FROM loans WHERE loan_amount > 0)
    GROUP BY age, sex
), ages AS (
    SELECT DISTINCT age FROM counts WHERE age IS NOT NULL
), sexes AS (
    SELECT DISTINCT sex FROM counts WHERE sex IS NOT NULL
)
SELECT a.age, s.sex, coalesce(cast(c.count_value AS VARCHAR), '-') AS cell
FROM ages a CROSS JOIN sexes s
LEFT JOIN counts c ON c.age = a.age AND c.sex = s.sex
