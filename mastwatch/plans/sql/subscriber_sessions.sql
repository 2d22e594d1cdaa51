WITH gaps AS (
    SELECT *, coalesce("timestamp" > lag("timestamp") OVER w + INTERVAL 30 MINUTE, true) AS opens
    FROM (SELECT DISTINCT * FROM ($history))
    WINDOW w AS (PARTITION BY subscriber_id ORDER BY "timestamp", message_id)
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY subscriber_id ORDER BY "timestamp", message_id) AS session_no FROM gaps
)
SELECT subscriber_id, min("timestamp") AS session_start, max("timestamp") AS last_event_ts, count(*) AS event_count,
       count(DISTINCT tower_id) AS tower_count,
       first(tower_id ORDER BY "timestamp", message_id) AS first_tower_id,
       last(tower_id ORDER BY "timestamp", message_id) AS last_tower_id,
       sum(total_throughput) AS total_mb, sum(poor)::BIGINT AS poor_count
FROM numbered
GROUP BY subscriber_id, session_no
