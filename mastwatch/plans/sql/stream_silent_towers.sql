WITH live AS ($live),
signs AS (
    SELECT tower_id, publish_ts AS last_seen_ts,
           lead(publish_ts) OVER (PARTITION BY tower_id ORDER BY publish_ts) AS resumed_ts
    FROM live
    WHERE publish_ts <= $watermark
)
SELECT * FROM signs WHERE coalesce(resumed_ts, $watermark) > last_seen_ts + INTERVAL 10 MINUTE
