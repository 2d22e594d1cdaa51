SELECT incident_id, delivery_id, tower_id, subscriber_id, publish_ts, latency_ms, network_quality,
       publish_ts < opened_ts AS is_before
FROM ($tickets) JOIN ($live) USING (tower_id)
WHERE publish_ts BETWEEN opened_ts - INTERVAL 10 MINUTE AND opened_ts + INTERVAL 10 MINUTE
