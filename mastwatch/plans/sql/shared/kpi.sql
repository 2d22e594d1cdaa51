count(*) AS event_count,
printf('%.2f', sum(printf('%.6f', download_mb)::DECIMAL(38, 6))::TEXT::DOUBLE / count(*))::DOUBLE AS avg_download_mb,
printf('%.2f', sum(printf('%.6f', upload_mb)::DECIMAL(38, 6))::TEXT::DOUBLE / count(*))::DOUBLE AS avg_upload_mb,
printf('%.2f', sum(printf('%.6f', latency_ms)::DECIMAL(38, 6))::TEXT::DOUBLE / count(*))::DOUBLE AS avg_latency_ms,
printf('%.2f', sum(printf('%.6f', packet_loss)::DECIMAL(38, 6))::TEXT::DOUBLE / count(*))::DOUBLE AS avg_packet_loss,
printf('%.2f', sum(printf('%.6f', signal_strength_dbm)::DECIMAL(38, 6))::TEXT::DOUBLE / count(*))::DOUBLE
    AS avg_signal_strength_dbm,
printf('%.2f', sum(printf('%.6f', total_throughput)::DECIMAL(38, 6))::TEXT::DOUBLE / count(*))::DOUBLE
    AS avg_total_throughput
