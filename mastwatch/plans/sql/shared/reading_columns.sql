event_id, subscriber_id, tower_id, province, technology,
download_mb, upload_mb, latency_ms, packet_loss, signal_strength_dbm
