-- Gross spend per uid over every purchase line.
SELECT uid, sum(price * qty) AS price_sum
FROM purchases
GROUP BY uid
