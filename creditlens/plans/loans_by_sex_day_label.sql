-- Loan total per (sex, yyyy-MM-dd day label); untimed loans form a null label.
SELECT u.sex, strftime(l.loan_time, '%Y-%m-%d') AS loan_day, sum(l.loan_amount) AS loan_amount
FROM loans l JOIN users u ON l.uid = u.uid
GROUP BY u.sex, strftime(l.loan_time, '%Y-%m-%d')
