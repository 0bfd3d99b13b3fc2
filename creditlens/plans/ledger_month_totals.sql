-- Ledger rows and total per uid and month text normalised to yyyy-MM.
WITH t AS (
    SELECT uid, loan_sum, trim(month, ' ' || chr(9) || chr(13) || chr(10)) AS m FROM loan_sums
), n AS (
    SELECT uid, loan_sum,
           CASE WHEN regexp_full_match(m, '[0-9]{4}[-/]?[0-9]{2}')
                 AND cast(right(m, 2) AS INTEGER) BETWEEN 1 AND 12
                THEN left(m, 4) || '-' || right(m, 2) END AS month
    FROM t
)
SELECT uid, month, count(*) AS n_rows, sum(loan_sum) AS loan_sum
FROM n
GROUP BY uid, month
