-- Users in both tables whose discounts and loans both total zero.
WITH disc AS (
    SELECT uid, sum(discount) AS discount_sum FROM purchases GROUP BY uid
), borrowed AS (
    SELECT uid, sum(loan_amount) AS loan_amount_sum FROM loans GROUP BY uid
)
SELECT d.uid, d.discount_sum, b.loan_amount_sum
FROM disc d JOIN borrowed b ON d.uid = b.uid
WHERE d.discount_sum = 0 AND b.loan_amount_sum = 0
