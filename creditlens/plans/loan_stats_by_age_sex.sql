-- Mean, largest and smallest loan per (age, sex), per loan-user pair.
SELECT u.age, u.sex,
       cast(sum(l.loan_amount) AS double) / count(*) AS avg_value,
       max(l.loan_amount) AS max_value,
       min(l.loan_amount) AS min_value
FROM loans l JOIN users u ON l.uid = u.uid
GROUP BY u.age, u.sex
