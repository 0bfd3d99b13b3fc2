-- Clicks per non-null page id of the click table.
SELECT 'click' || pid AS key, count(*) AS clicks
FROM page_clicks
WHERE pid IS NOT NULL
GROUP BY pid
