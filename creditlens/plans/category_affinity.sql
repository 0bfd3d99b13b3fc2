-- Pairs of categories by common buyers.
WITH bought AS (
    SELECT DISTINCT uid, cate_id FROM purchases WHERE qty > 0 AND cate_id IS NOT NULL
), buyers AS (
    SELECT cate_id, count(*) AS n FROM bought GROUP BY cate_id
), pairs AS (
    SELECT a.cate_id AS category_a, b.cate_id AS category_b, count(*) AS n_both
    FROM bought a JOIN bought b ON a.uid = b.uid AND a.cate_id < b.cate_id GROUP BY ALL
)
SELECT category_a, category_b, n_both, a.n AS n_a, b.n AS n_b,
       n_both::DOUBLE * (SELECT count(DISTINCT uid) FROM bought) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN buyers a ON a.cate_id = category_a JOIN buyers b ON b.cate_id = category_b
