-- Visits: a new one begins after more than 30 minutes without a click.
WITH flagged AS (
    SELECT *, CASE WHEN click_time > lag(click_time) OVER w + INTERVAL 30 MINUTES THEN 1 ELSE 0 END AS late
    FROM page_clicks WHERE uid IS NOT NULL AND click_time IS NOT NULL
    WINDOW w AS (PARTITION BY uid ORDER BY click_time)
), numbered AS (
    SELECT *, sum(late) OVER (PARTITION BY uid ORDER BY click_time RANGE UNBOUNDED PRECEDING) AS visit FROM flagged
), bounds AS (
    SELECT *, min(click_time) OVER v AS visit_start, max(click_time) OVER v AS visit_end
    FROM numbered WINDOW v AS (PARTITION BY uid, visit)
)
SELECT uid, visit_start, visit_end, count(*) AS n_clicks, count(DISTINCT pid) AS n_pages,
       min(pid) FILTER (click_time = visit_start) AS entry_page, min(pid) FILTER (click_time = visit_end) AS exit_page
FROM bounds GROUP BY uid, visit_start, visit_end
