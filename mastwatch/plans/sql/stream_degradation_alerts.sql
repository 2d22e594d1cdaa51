WITH verdicts AS (
    SELECT tower_id, window_end, avg_latency_ms, $is_degraded AS is_bad,
           CASE WHEN is_bad = lag(is_bad) OVER w AND is_bad = lag(is_bad, 2) OVER w THEN is_bad END AS verdict
    FROM ($stream_tower_kpi)
    WINDOW w AS (PARTITION BY tower_id ORDER BY window_end)
), states AS (
    SELECT *, coalesce(last_value(verdict IGNORE NULLS) OVER earlier, false) AS was_open
    FROM verdicts
    WINDOW earlier AS (PARTITION BY tower_id ORDER BY window_end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), alerts AS (
    SELECT *, max(window_end) FILTER (NOT was_open) OVER (PARTITION BY tower_id ORDER BY window_end) AS raised_ts
    FROM states
    WHERE was_open OR verdict
)
SELECT tower_id, raised_ts, max(window_end) FILTER (NOT verdict) AS cleared_ts,
       count(*) FILTER (is_bad) AS bad_windows, max(avg_latency_ms) AS worst_latency_ms
FROM alerts
GROUP BY ALL
