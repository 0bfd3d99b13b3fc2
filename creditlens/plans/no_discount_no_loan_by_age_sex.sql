-- Users rows per (age, sex) never discounted and never with a positive loan.
SELECT age, sex, count(*) AS count_value
FROM users
WHERE uid NOT IN (SELECT uid FROM purchases WHERE discount > 0)
  AND uid NOT IN (SELECT uid FROM loans WHERE loan_amount > 0)
GROUP BY age, sex
