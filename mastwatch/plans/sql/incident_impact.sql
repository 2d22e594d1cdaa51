WITH pairs AS (
    SELECT *, "timestamp" >= opened_ts AND (closed_ts IS NULL OR "timestamp" < closed_ts) AS during,
           "timestamp" >= opened_ts - INTERVAL 7 DAY AND "timestamp" < opened_ts AS earlier
    FROM ($tickets) LEFT JOIN ($history) USING (tower_id)
)
SELECT incident_id, tower_id, count(*) FILTER (during) AS event_count,
       count(DISTINCT subscriber_id) FILTER (during AND poor = 1) AS hurt_subscribers,
       avg(latency_ms) FILTER (during) AS mean_latency_ms, avg(latency_ms) FILTER (earlier) AS baseline_latency_ms
FROM pairs
GROUP BY ALL
