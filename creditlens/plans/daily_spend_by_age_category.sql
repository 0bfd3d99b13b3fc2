-- Gross spend per (age, day, category), every group.
SELECT u.age, p.buy_time, p.cate_id, sum(p.price * p.qty) AS total_price
FROM purchases p JOIN users u ON p.uid = u.uid
WHERE p.qty > 0
GROUP BY u.age, p.buy_time, p.cate_id
