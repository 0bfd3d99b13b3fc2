-- Number of loans and total loan amount per uid.
SELECT uid, count(*) AS n_loans, sum(loan_amount) AS loan_amount_sum
FROM loans
GROUP BY uid
