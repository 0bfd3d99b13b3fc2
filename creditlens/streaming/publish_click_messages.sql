-- Click rows as messages: key uid, value 'yyyy-MM-dd HH:mm:ss,pid' with nulls as empty text.
SELECT uid AS key,
       coalesce(strftime(click_time, '%Y-%m-%d %H:%M:%S'), '') || ',' || coalesce(pid, '') AS value
FROM page_clicks
