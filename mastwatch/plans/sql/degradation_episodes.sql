WITH hours AS (
    SELECT *, $is_degraded AS is_bad, max(starts) OVER (PARTITION BY tower_id) AS latest
    FROM (SELECT tower_id, date_trunc('hour', "timestamp") AS starts, $kpi FROM ($history) GROUP BY ALL)
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY tower_id ORDER BY starts)
            - row_number() OVER (PARTITION BY tower_id, is_bad ORDER BY starts) AS run
    FROM hours
)
SELECT tower_id, min(starts) AS episode_start, max(starts) + INTERVAL 1 HOUR AS episode_end, count(*) AS bad_hours,
       sum(event_count)::BIGINT AS event_count, max(avg_latency_ms) AS worst_latency_ms,
       bool_or(starts = latest) AS is_ongoing
FROM runs
WHERE is_bad
GROUP BY tower_id, run
HAVING count(*) >= 2
