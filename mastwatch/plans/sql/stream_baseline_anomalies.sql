WITH live AS ($live),
baselines AS (
    SELECT tower_id, technology, avg(latency_ms) AS baseline_latency_ms, stddev_samp(latency_ms) AS deviation
    FROM ($history)
    GROUP BY tower_id, technology
    HAVING count(*) >= 30 AND count(DISTINCT latency_ms) > 1
), windows AS (
    SELECT tower_id, technology, time_bucket(INTERVAL 5 MINUTE, publish_ts) AS starts,
           count(*) AS event_count, avg(latency_ms) AS mean_latency_ms
    FROM live
    GROUP BY ALL
)
SELECT tower_id, technology, starts AS window_start, event_count, mean_latency_ms, baseline_latency_ms,
       baseline_latency_ms + 3.5 * deviation / sqrt(event_count) AS limit_ms,
       coalesce(mean_latency_ms > limit_ms, false) AS is_abnormal
FROM windows LEFT JOIN baselines USING (tower_id, technology)
WHERE starts + INTERVAL 5 MINUTE <= $watermark
