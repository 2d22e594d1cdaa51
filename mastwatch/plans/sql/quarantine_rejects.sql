SELECT delivery_id, publish_ts, reject_reason, payload FROM ($judged_deliveries) WHERE reject_reason IS NOT NULL
