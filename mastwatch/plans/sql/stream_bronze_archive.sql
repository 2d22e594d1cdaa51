SELECT delivery_id, message_id, publish_ts, message, CASE WHEN message IS NULL THEN payload END AS undecoded
FROM ($deliveries)
