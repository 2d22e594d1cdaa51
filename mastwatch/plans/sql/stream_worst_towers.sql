WITH live AS ($live),
periods AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, window_start) AS period_start, tower_id,
           count(*) AS bad_minutes, max(avg_latency_ms) AS worst_latency_ms
    FROM (SELECT tower_id, window_start, $kpi FROM live GROUP BY ALL)
    WHERE $is_degraded
    GROUP BY ALL
)
SELECT period_start,
       row_number() OVER (PARTITION BY period_start ORDER BY bad_minutes DESC, worst_latency_ms DESC, tower_id) AS place,
       tower_id, bad_minutes, worst_latency_ms
FROM periods
WHERE period_start + INTERVAL 15 MINUTE <= $watermark
QUALIFY place <= 10
