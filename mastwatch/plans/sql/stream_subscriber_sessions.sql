WITH live AS ($live),
gaps AS (
    SELECT *, coalesce(publish_ts > lag(publish_ts) OVER w + INTERVAL 5 MINUTE, true) AS opens
    FROM live
    WINDOW w AS (PARTITION BY subscriber_id ORDER BY publish_ts)
), sessions AS (
    SELECT subscriber_id, min(publish_ts) AS session_start, max(publish_ts) + INTERVAL 5 MINUTE AS session_end,
           count(*) AS event_count, sum(poor)::BIGINT AS poor_count, sum(total_throughput) AS total_mb,
           max(latency_ms) AS worst_latency_ms
    FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY subscriber_id ORDER BY publish_ts) AS session_no FROM gaps)
    GROUP BY subscriber_id, session_no
)
SELECT * FROM sessions WHERE session_end <= $watermark
