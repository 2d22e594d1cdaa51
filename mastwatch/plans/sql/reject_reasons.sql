SELECT reject_reason, count(*) AS delivery_count,
       min(publish_ts) AS first_publish_ts, max(publish_ts) AS last_publish_ts
FROM ($quarantine_rejects)
GROUP BY reject_reason
