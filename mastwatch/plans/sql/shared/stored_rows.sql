SELECT * REPLACE (timezone('UTC', publish_ts) AS publish_ts) FROM network_events
