SELECT delivery_id, status, $reading_columns, timestamp_text FROM ($parsed_deliveries)
