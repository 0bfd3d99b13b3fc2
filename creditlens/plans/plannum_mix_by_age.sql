-- Loans and loan total per (age band, instalment count), over loan-user pairs.
SELECT u.age, l.plannum, count(*) AS n_loans, sum(l.loan_amount) AS loan_amount_sum
FROM loans l JOIN users u ON l.uid = u.uid
GROUP BY u.age, l.plannum
