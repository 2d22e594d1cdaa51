SELECT delivery_id, publish_ts, $gold_columns
FROM ($live)
QUALIFY coalesce(
    receive_ts > lag(receive_ts) OVER (PARTITION BY event_id ORDER BY receive_ts, delivery_id) + INTERVAL 1 HOUR, true)
