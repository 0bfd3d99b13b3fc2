-- Per page: visitors, visitors with a loan within 7 days after one of their clicks, and the share.
WITH visitors AS (
    SELECT DISTINCT uid, pid FROM page_clicks
    WHERE uid IS NOT NULL AND pid IS NOT NULL AND click_time IS NOT NULL
), converted AS (
    SELECT DISTINCT c.uid, c.pid
    FROM page_clicks c JOIN loans l ON c.uid = l.uid
    WHERE c.pid IS NOT NULL AND c.click_time IS NOT NULL AND l.loan_time IS NOT NULL
      AND l.loan_time >= c.click_time AND l.loan_time <= c.click_time + INTERVAL 7 DAY
)
SELECT v.pid, count(*) AS n_clickers, count(k.uid) AS n_converted,
       cast(count(k.uid) AS DOUBLE) / count(*) AS conversion
FROM visitors v LEFT JOIN converted k ON v.uid = k.uid AND v.pid = k.pid
GROUP BY v.pid
