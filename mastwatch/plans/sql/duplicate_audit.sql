SELECT event_id, count(*) AS row_count, count(DISTINCT message_id) AS message_count,
       count(DISTINCT ($reading_columns, timestamp_text)) AS version_count,
       CASE WHEN version_count > 1 THEN 'conflict' WHEN message_count > 1 THEN 'retry' ELSE 'redelivery' END AS kind,
       min(publish_ts) AS first_publish_ts, max(publish_ts) AS last_publish_ts
FROM ($history)
GROUP BY event_id
HAVING count(*) > 1
