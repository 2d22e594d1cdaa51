WITH live AS ($live),
minutes AS (
    SELECT tower_id, $kpi, count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS load_share
    FROM live
    GROUP BY tower_id, window_start
)
SELECT *
FROM (SELECT tower_id, count(*) AS event_count, count(DISTINCT subscriber_id) AS subscriber_count FROM live GROUP BY ALL)
JOIN (
    SELECT tower_id, count(*) AS active_minutes, max(avg_latency_ms) AS worst_minute_latency_ms,
           max(load_share) AS top_load_share
    FROM minutes
    GROUP BY ALL
) USING (tower_id)
