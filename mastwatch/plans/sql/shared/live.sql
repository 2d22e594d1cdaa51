WITH typed AS ($parsed_deliveries)
SELECT *, date_trunc('minute', publish_ts) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end
FROM ($enriched)
