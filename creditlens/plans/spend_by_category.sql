-- Row count and gross spend per category over positive quantities.
SELECT cate_id, count(*) AS n_rows, sum(price * qty) AS total_price
FROM purchases
WHERE qty > 0
GROUP BY cate_id
