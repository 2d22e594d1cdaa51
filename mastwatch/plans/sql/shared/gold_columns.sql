$reading_columns,
signal_level, latency_category, packet_loss_category, network_quality,
throughput_ratio, total_throughput, upload_ratio, hour, day_of_week, is_peak_hour, "timestamp"
