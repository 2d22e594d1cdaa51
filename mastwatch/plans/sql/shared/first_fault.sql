CASE
    WHEN list_count([event_id, subscriber_id, tower_id, province, technology, timestamp_text]) < 6
      OR list_count([download_mb, upload_mb, latency_ms, packet_loss, signal_strength_dbm]) < 5
        THEN 'missing_field'
    WHEN NOT (isfinite(download_mb) AND isfinite(upload_mb) AND isfinite(latency_ms)
              AND isfinite(packet_loss) AND isfinite(signal_strength_dbm)) THEN 'non_finite'
    WHEN download_mb < 0 OR upload_mb < 0 OR latency_ms < 0 OR packet_loss < 0 THEN 'negative_value'
    WHEN greatest(download_mb, upload_mb, latency_ms) >= 1e15 OR packet_loss > 100
      OR signal_strength_dbm NOT BETWEEN -150 AND -30 THEN 'out_of_range'
    WHEN NOT $is_real_time THEN 'bad_timestamp'
END
