(avg_latency_ms >= 50 OR avg_packet_loss >= 2)
