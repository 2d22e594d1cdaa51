WITH deliveries AS ($deliveries),
typed AS (
    SELECT publish_ts, key AS json_key,
           CASE WHEN type = 'VARCHAR' THEN 'string'
                WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(type) END AS json_type
    FROM deliveries JOIN ($json_members) USING (delivery_id)
)
SELECT json_key, json_type, count(*) AS delivery_count,
       min(publish_ts) AS first_publish_ts, max(publish_ts) AS last_publish_ts,
       CASE json_type
           WHEN 'number' THEN json_key IN ('download_mb', 'upload_mb', 'latency_ms', 'packet_loss', 'signal_strength_dbm')
           WHEN 'string' THEN json_key IN ('event_id', 'subscriber_id', 'tower_id', 'province', 'technology', 'timestamp')
           ELSE false END AS is_expected
FROM typed
GROUP BY json_key, json_type
