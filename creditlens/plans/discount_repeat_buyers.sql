-- Buyers who start in a category with or without a discount, and how many buy there again within 30 days.
WITH counted AS (
    SELECT * FROM purchases WHERE qty > 0 AND buy_time IS NOT NULL AND cate_id IS NOT NULL
), starts AS (
    SELECT uid, cate_id, min(buy_time) AS start FROM counted GROUP BY ALL
), followed AS (
    SELECT s.*, EXISTS (SELECT 1 FROM counted c WHERE c.uid = s.uid AND c.cate_id = s.cate_id AND c.buy_time = s.start AND c.discount > 0) AS discounted,
           EXISTS (SELECT 1 FROM counted c WHERE c.uid = s.uid AND c.cate_id = s.cate_id AND c.buy_time BETWEEN s.start + 1 AND s.start + 30) AS returned
    FROM starts s WHERE s.start <= (SELECT max(buy_time) FROM counted) - 30
)
SELECT cate_id, discounted, count(*) AS n_buyers, count(*) FILTER (returned) AS n_returned,
       count(*) FILTER (returned) / count(*) AS return_rate
FROM followed GROUP BY ALL
