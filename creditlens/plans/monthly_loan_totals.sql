-- Loan total per uid and calendar month of timed loans.
SELECT uid, strftime(loan_time, '%Y-%m') AS month, sum(loan_amount) AS loan_sum
FROM loans
WHERE loan_time IS NOT NULL
GROUP BY uid, strftime(loan_time, '%Y-%m')
