-- Daily spend series per age band over the days of the capped daily spend, '-' for gaps.
WITH top AS (
    WITH g AS (
        SELECT u.age, p.buy_time, sum(p.price * p.qty) AS total_price
        FROM purchases p JOIN users u ON p.uid = u.uid
        WHERE p.qty > 0
        GROUP BY u.age, p.buy_time
    )
    SELECT age, buy_time, total_price FROM g
    ORDER BY buy_time ASC NULLS LAST, age ASC NULLS LAST
    LIMIT 200
), axis AS (
    SELECT buy_time AS t, row_number() OVER (ORDER BY buy_time) AS pos
    FROM (SELECT DISTINCT buy_time FROM top WHERE buy_time IS NOT NULL)
), series AS (
    SELECT DISTINCT age AS s FROM top WHERE age IS NOT NULL AND buy_time IS NOT NULL
)
SELECT series.s AS age, strftime(axis.t, '%Y-%m-%d') AS day, cast(axis.pos AS INTEGER) AS pos,
       coalesce(cast(cast(round(top.total_price, 2) AS DECIMAL(38,2)) AS VARCHAR), '-') AS cell
FROM series CROSS JOIN axis
LEFT JOIN top ON top.age = series.s AND top.buy_time = axis.t
