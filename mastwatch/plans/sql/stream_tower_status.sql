SELECT tower_id, count(*) OVER tower AS event_count, (sum(poor) OVER tower)::BIGINT AS poor_count,
       publish_ts AS last_publish_ts, province, technology, latency_ms, packet_loss, network_quality
FROM ($live)
WINDOW tower AS (PARTITION BY tower_id)
QUALIFY row_number() OVER (PARTITION BY tower_id ORDER BY publish_ts DESC, delivery_id DESC) = 1
