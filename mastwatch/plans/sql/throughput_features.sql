SELECT message_id, throughput_ratio, total_throughput, upload_ratio FROM ($history)
