SELECT * REPLACE (timezone('UTC', opened_ts) AS opened_ts, timezone('UTC', closed_ts) AS closed_ts)
FROM tower_incidents
