-- Both per-user lists in the per-user result table; the discount total is stored as price_sum.
WITH spend AS (
    SELECT uid, sum(price * qty) AS price_sum FROM purchases GROUP BY uid
), borrowed AS (
    SELECT uid, sum(loan_amount) AS loan_amount_sum FROM loans GROUP BY uid
)
SELECT s.uid, s.price_sum, b.loan_amount_sum
FROM spend s JOIN borrowed b ON s.uid = b.uid
WHERE b.loan_amount_sum > 20 AND s.price_sum > b.loan_amount_sum
UNION ALL
SELECT uid, discount_sum AS price_sum, loan_amount_sum FROM (
    WITH disc AS (
        SELECT uid, sum(discount) AS discount_sum FROM purchases GROUP BY uid
    ), borrowed AS (
        SELECT uid, sum(loan_amount) AS loan_amount_sum FROM loans GROUP BY uid
    )
    SELECT d.uid, d.discount_sum, b.loan_amount_sum
    FROM disc d JOIN borrowed b ON d.uid = b.uid
    WHERE d.discount_sum = 0 AND b.loan_amount_sum = 0
)
