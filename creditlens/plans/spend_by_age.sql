-- Gross spend per age band over positive quantities, every purchase-user pair.
SELECT u.age, sum(p.price * p.qty) AS total_price
FROM purchases p JOIN users u ON p.uid = u.uid
WHERE p.qty > 0
GROUP BY u.age
