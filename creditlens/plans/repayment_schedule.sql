-- Every instalment of every loan, summed per user and month.
WITH counted AS (
    SELECT uid, date_trunc('month', loan_time)::DATE AS taken, loan_amount, plannum,
           (((loan_amount * 10000000000)::HUGEINT // plannum)::DECIMAL(38,0) * 0.0000000001::DECIMAL(10,10))::DECIMAL(30,10) AS each
    FROM loans
    WHERE loan_time IS NOT NULL AND loan_amount > 0 AND plannum BETWEEN 1 AND 360
), due AS (
    SELECT uid, (taken + to_months(k::INTEGER))::DATE AS due_month,
           CASE WHEN k = plannum THEN loan_amount - each * (plannum - 1) ELSE each END AS amount
    FROM counted, unnest(generate_series(1, plannum)) AS s(k)
), months AS (
    SELECT uid, due_month, count(*) AS n_due, sum(amount) AS due_amount FROM due GROUP BY ALL
), paid AS (
    SELECT *, sum(due_amount) OVER (PARTITION BY uid ORDER BY due_month) AS paid FROM months
), taken AS (
    SELECT uid, taken, sum(sum(loan_amount)) OVER (PARTITION BY uid ORDER BY taken) AS total FROM counted GROUP BY uid, taken
)
SELECT p.uid, p.due_month, p.n_due, p.due_amount, t.total - p.paid AS outstanding
FROM paid p ASOF JOIN taken t ON p.uid = t.uid AND p.due_month >= t.taken
