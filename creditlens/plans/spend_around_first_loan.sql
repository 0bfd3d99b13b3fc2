-- Spending of borrowers on each of the 30 days before and after their first loan.
WITH counted AS (
    SELECT * FROM purchases WHERE qty > 0 AND buy_time IS NOT NULL
), first AS (
    SELECT uid, min(loan_time)::DATE AS start FROM loans WHERE loan_time IS NOT NULL AND loan_amount > 0 GROUP BY uid
), axis AS (
    SELECT unnest(generate_series(-30, 30))::INTEGER AS days_after
), observed AS (
    SELECT days_after, count(*) AS n FROM axis, first
    WHERE start + days_after BETWEEN (SELECT min(buy_time) FROM counted) AND (SELECT max(buy_time) FROM counted) GROUP BY ALL
), bought AS (
    SELECT c.buy_time - f.start AS days_after, count(DISTINCT c.uid) AS n, sum(c.price * c.qty) AS spend
    FROM counted c JOIN first f USING (uid) GROUP BY ALL
)
SELECT a.days_after, coalesce(o.n, 0) AS n_borrowers, coalesce(b.n, 0) AS n_buyers, coalesce(b.spend, 0) AS spend,
       CASE WHEN o.n > 0 THEN coalesce(b.spend, 0)::DOUBLE / o.n END AS avg_spend
FROM axis a LEFT JOIN observed o USING (days_after) LEFT JOIN bought b USING (days_after)
