WITH steps AS (
    SELECT subscriber_id, "timestamp", message_id, tower_id AS from_tower_id, lead(tower_id) OVER w AS to_tower_id,
           signal_strength_dbm AS signal_before, lead(signal_strength_dbm) OVER w AS signal_after,
           lead("timestamp") OVER w <= "timestamp" + INTERVAL 10 MINUTE AS is_soon
    FROM (SELECT DISTINCT * FROM ($history))
    WINDOW w AS (PARTITION BY subscriber_id ORDER BY "timestamp", message_id)
), returns AS (
    SELECT *, lead(is_soon) OVER w AND lead(to_tower_id) OVER w = from_tower_id AS bounces
    FROM steps
    WINDOW w AS (PARTITION BY subscriber_id ORDER BY "timestamp", message_id)
)
SELECT from_tower_id, to_tower_id, count(*) AS handover_count, count(DISTINCT subscriber_id) AS subscriber_count,
       count(*) FILTER (bounces) AS bounce_count,
       avg(signal_before) AS mean_signal_before_dbm, avg(signal_after) AS mean_signal_after_dbm
FROM returns
WHERE is_soon AND from_tower_id <> to_tower_id
GROUP BY ALL
