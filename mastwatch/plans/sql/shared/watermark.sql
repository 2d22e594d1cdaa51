(SELECT max(publish_ts) - INTERVAL 2 MINUTE FROM live)
