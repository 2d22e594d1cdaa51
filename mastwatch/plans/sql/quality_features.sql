SELECT message_id, signal_level, latency_category, packet_loss_category, network_quality FROM ($history)
