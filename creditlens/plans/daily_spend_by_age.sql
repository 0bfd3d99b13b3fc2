-- Gross spend per (age, day), first 200 groups by day then age, nulls last.
WITH g AS (
    SELECT u.age, p.buy_time, sum(p.price * p.qty) AS total_price
    FROM purchases p JOIN users u ON p.uid = u.uid
    WHERE p.qty > 0
    GROUP BY u.age, p.buy_time
)
SELECT age, buy_time, total_price FROM g
ORDER BY buy_time ASC NULLS LAST, age ASC NULLS LAST
LIMIT 200
