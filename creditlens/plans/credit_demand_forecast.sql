-- Weighted ridge regression by its normal equations, solved by elimination. The model of a month learns from the two before it.
WITH RECURSIVE accounts AS (
    SELECT uid, coalesce(max(cast(limit_amt AS DOUBLE)), 0) AS limit_amt FROM users GROUP BY uid
), activity AS (
    SELECT uid, date_trunc('month', loan_time) AS month, loan_amount AS borrowed, 1 AS loan, 0 AS spend, 0 AS click
    FROM loans WHERE loan_time IS NOT NULL
    UNION ALL
    SELECT uid, date_trunc('month', buy_time), 0, 0, price * greatest(coalesce(qty, 0), 0), 0 FROM purchases WHERE buy_time IS NOT NULL
    UNION ALL
    SELECT uid, date_trunc('month', click_time), 0, 0, 0, 1 FROM page_clicks WHERE click_time IS NOT NULL
), months(month, n) AS (
    VALUES (DATE '2023-06-01', 3), (DATE '2023-07-01', 4), (DATE '2023-08-01', 5), (DATE '2023-09-01', 6)
), known AS (
    SELECT m.month, uid, cast(sum(borrowed) AS DOUBLE) / n AS average, sum(loan) AS n_loans,
           ln(1 + cast(sum(spend) AS DOUBLE) / n) AS spend_log, ln(1 + sum(click) / n) AS click_log
    FROM months m JOIN activity a ON a.month < m.month AND a.month >= DATE '2023-03-01'
    GROUP BY m.month, n, uid
), mean_loans AS (
    SELECT m.month, cast(sum(borrowed) AS DOUBLE) / nullif(sum(loan), 0) AS mean_loan
    FROM months m JOIN activity a ON a.month < m.month AND a.month >= DATE '2023-03-01'
    GROUP BY m.month
), totals AS (
    SELECT uid, month, sum(borrowed) AS actual FROM activity GROUP BY uid, month
), features AS (
    SELECT m.month, u.uid, coalesce(t.actual, 0) AS actual, coalesce(n_loans, 0) AS n_loans,
           [1, coalesce(average, 0), coalesce(n_loans, 0) / n * coalesce(mean_loan, 0),
            coalesce(average * n_loans / (n_loans + 4), 0), coalesce(spend_log, 0), coalesce(click_log, 0), limit_amt] AS x
    FROM months m CROSS JOIN accounts u
    LEFT JOIN known k ON k.month = m.month AND k.uid = u.uid
    LEFT JOIN mean_loans l ON l.month = m.month
    LEFT JOIN totals t ON t.month = m.month AND t.uid = u.uid
), examples AS (
    SELECT m.month AS model, f.uid, f.month, 1 / (1 + n_loans) AS weight, list_append(x, cast(actual AS DOUBLE)) AS v
    FROM months m JOIN features f ON f.month < m.month AND f.month >= m.month - INTERVAL 2 MONTH
    WHERE m.month >= DATE '2023-08-01'
), products AS (  -- Weighted means of the products of each two columns; column 1 is constant, column 8 the total to predict.
    SELECT model, i, j, sum(weight * v[i] * v[j]) / sum(weight) AS p
    FROM examples, range(1, 9) r(i), range(1, 9) s(j) GROUP BY model, i, j
), centred AS (
    SELECT a.model, a.i, a.j, a.p - b.p * c.p AS p
    FROM products a JOIN products b ON b.model = a.model AND b.i = 1 AND b.j = a.i
    JOIN products c ON c.model = a.model AND c.i = 1 AND c.j = a.j
    WHERE a.i > 1 AND a.j > 1
), penalised AS (  -- The penalty is relative to each column's variance and to the deviation of the totals.
    SELECT c.model, c.i, c.j, c.p * CASE WHEN c.i = c.j THEN 1 + 0.001 / sqrt(y.p) ELSE 1 END AS p
    FROM centred c JOIN centred y ON y.model = c.model AND y.i = 8 AND y.j = 8 WHERE c.i < 8
), equations AS (
    SELECT model, list(line ORDER BY i) AS m FROM (SELECT model, i, list(p ORDER BY j) AS line FROM penalised GROUP BY model, i) GROUP BY model
), solved AS (
    SELECT model, 1 AS k, m FROM equations
    UNION ALL
    SELECT model, k + 1, list_transform(range(1, 7), lambda i: list_transform(range(1, 8), lambda j:
        CASE WHEN i = k THEN m[k][j] / m[k][k] ELSE m[i][j] - m[i][k] * m[k][j] / m[k][k] END))
    FROM solved WHERE k <= 6
), models AS (
    SELECT s.model, list_transform(m, lambda line: line[7]) AS slopes, means
    FROM solved s JOIN (SELECT model, list(p ORDER BY j) AS means FROM products WHERE i = 1 GROUP BY model) USING (model)
    WHERE k = 7
), predicted AS (
    SELECT f.uid, f.month, f.actual,
           greatest(means[8] + list_dot_product(slopes, list_transform(range(2, 8), lambda i: x[i] - means[i])), 0) AS total
    FROM features f JOIN models ON model = f.month
)
SELECT a.uid, cast(a.actual AS DECIMAL(30,10)) AS actual, a.total AS backtest, s.total AS forecast
FROM predicted a JOIN predicted s ON s.uid = a.uid
WHERE a.month = DATE '2023-08-01' AND s.month = DATE '2023-09-01'
