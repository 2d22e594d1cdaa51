SELECT $gold_columns, publish_ts, origin
FROM (
    SELECT *, 'network_events' AS origin FROM ($history)
    UNION ALL BY NAME
    SELECT *, 'bus_messages' AS origin FROM ($live)
)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY publish_ts DESC, origin, message_id DESC, delivery_id DESC) = 1
