-- Days from activation to the first timed loan per distinct (uid, active_date).
WITH first_loan AS (
    SELECT uid, min(cast(loan_time AS date)) AS first_loan_day
    FROM loans WHERE loan_time IS NOT NULL GROUP BY uid
), activated AS (
    SELECT DISTINCT uid, active_date FROM users WHERE active_date IS NOT NULL
)
SELECT a.uid, a.active_date, f.first_loan_day, cast(f.first_loan_day - a.active_date AS integer) AS days
FROM activated a JOIN first_loan f ON a.uid = f.uid
