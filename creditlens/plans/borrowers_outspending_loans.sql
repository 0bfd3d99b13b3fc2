-- Users whose loans total more than 20 and whose gross spend exceeds their loans.
WITH spend AS (
    SELECT uid, sum(price * qty) AS price_sum FROM purchases GROUP BY uid
), borrowed AS (
    SELECT uid, sum(loan_amount) AS loan_amount_sum FROM loans GROUP BY uid
)
SELECT s.uid, s.price_sum, b.loan_amount_sum
FROM spend s JOIN borrowed b ON s.uid = b.uid
WHERE b.loan_amount_sum > 20 AND s.price_sum > b.loan_amount_sum
