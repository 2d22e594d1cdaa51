WITH minutes AS ($tower_kpi),
grid AS (
    SELECT tower_id,
           unnest((SELECT generate_series(min(window_start), max(window_start), INTERVAL 1 MINUTE) FROM minutes)) AS slot
    FROM towers
)
SELECT grid.tower_id, slot AS window_start,
       CASE WHEN minutes.window_start = slot THEN minutes.event_count ELSE 0 END AS event_count,
       avg_latency_ms AS last_latency_ms, date_diff('minute', minutes.window_start, slot) AS silent_minutes
FROM grid ASOF LEFT JOIN minutes ON grid.tower_id = minutes.tower_id AND slot >= minutes.window_start
