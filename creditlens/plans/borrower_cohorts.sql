-- Borrowers by month of first loan, followed over later months.
WITH first AS (
    SELECT uid, date_trunc('month', min(loan_time))::DATE AS cohort_month FROM loans WHERE loan_time IS NOT NULL GROUP BY uid
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY ALL
)
SELECT f.cohort_month, date_diff('month', f.cohort_month, l.loan_time) AS months_later, any_value(s.cohort_size) AS cohort_size,
       count(DISTINCT l.uid) AS n_borrowers, count(DISTINCT l.uid) / any_value(s.cohort_size) AS share, sum(l.loan_amount) AS loan_amount
FROM loans l JOIN first f USING (uid) JOIN sizes s USING (cohort_month)
WHERE l.loan_time IS NOT NULL
GROUP BY f.cohort_month, months_later
