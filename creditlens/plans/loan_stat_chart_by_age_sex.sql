-- Per measure, loan statistics per age band with one series per sex, two decimals, '-' for gaps.
WITH stats AS (
    SELECT u.age, u.sex,
           cast(sum(l.loan_amount) AS DECIMAL(38,10)) / count(*) AS avg_value,
           max(l.loan_amount) AS max_value, min(l.loan_amount) AS min_value
    FROM loans l JOIN users u ON l.uid = u.uid
    GROUP BY u.age, u.sex
), ages AS (
    SELECT DISTINCT age FROM stats WHERE age IS NOT NULL
), sexes AS (
    SELECT DISTINCT sex FROM stats WHERE sex IS NOT NULL
), measures AS (
    SELECT * FROM (VALUES ('avg'), ('max'), ('min')) m(measure)
)
SELECT m.measure, a.age, s.sex,
       coalesce(cast(cast(round(CASE m.measure WHEN 'avg' THEN cast(st.avg_value AS DECIMAL(38,10))
                                               WHEN 'max' THEN st.max_value
                                               ELSE st.min_value END, 2) AS DECIMAL(38,2)) AS VARCHAR), '-') AS cell
FROM measures m CROSS JOIN ages a CROSS JOIN sexes s
LEFT JOIN stats st ON st.age = a.age AND st.sex = s.sex
