SELECT message_id, hour, day_of_week, is_peak_hour, "timestamp" FROM ($history)
