-- Daily loan series per sex over the days of the capped daily totals, '-' for gaps.
WITH top AS (
    WITH g AS (
        SELECT u.sex, cast(l.loan_time AS date) AS loan_time, sum(l.loan_amount) AS loan_amount
        FROM loans l JOIN users u ON l.uid = u.uid
        WHERE l.loan_time IS NOT NULL
        GROUP BY u.sex, cast(l.loan_time AS date)
    )
    SELECT sex, loan_time, loan_amount FROM g
    ORDER BY loan_time ASC NULLS LAST, sex ASC NULLS LAST
    LIMIT 100
), axis AS (
    SELECT loan_time AS t, row_number() OVER (ORDER BY loan_time) AS pos
    FROM (SELECT DISTINCT loan_time FROM top WHERE loan_time IS NOT NULL)
), series AS (
    SELECT DISTINCT sex AS s FROM top WHERE sex IS NOT NULL AND loan_time IS NOT NULL
)
SELECT series.s AS sex, strftime(axis.t, '%Y-%m-%d') AS day, cast(axis.pos AS INTEGER) AS pos,
       coalesce(cast(cast(round(top.loan_amount, 2) AS DECIMAL(38,2)) AS VARCHAR), '-') AS cell
FROM series CROSS JOIN axis
LEFT JOIN top ON top.sex = series.s AND top.loan_time = axis.t
