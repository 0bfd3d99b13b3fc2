-- Distinct users per date, and in the 7 and 30 days that end with it.
WITH activity AS (
    SELECT uid, click_time::DATE AS day FROM page_clicks
    UNION SELECT uid, buy_time FROM purchases
    UNION SELECT uid, loan_time::DATE FROM loans
), days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM activity WHERE uid IS NOT NULL
)
SELECT d.day, count(DISTINCT a.uid) FILTER (a.day = d.day) AS active_day,
       count(DISTINCT a.uid) FILTER (a.day > d.day - 7) AS active_week, count(DISTINCT a.uid) AS active_month
FROM days d LEFT JOIN activity a ON a.day BETWEEN d.day - 29 AND d.day
GROUP BY d.day
