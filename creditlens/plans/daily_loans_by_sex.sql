-- Loan total per (sex, day start) of timed loans, first 100 groups by bucket then sex, nulls last.
WITH g AS (
    SELECT u.sex, cast(l.loan_time AS date) AS loan_time, sum(l.loan_amount) AS loan_amount
    FROM loans l JOIN users u ON l.uid = u.uid
    WHERE l.loan_time IS NOT NULL
    GROUP BY u.sex, cast(l.loan_time AS date)
)
SELECT sex, loan_time, loan_amount FROM g
ORDER BY loan_time ASC NULLS LAST, sex ASC NULLS LAST
LIMIT 100
