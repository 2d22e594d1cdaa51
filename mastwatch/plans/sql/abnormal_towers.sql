WITH centred AS (
    SELECT tower_id, technology, event_count, avg_latency_ms,
           median(avg_latency_ms) OVER (PARTITION BY technology) AS median_latency_ms
    FROM (SELECT tower_id, technology, $kpi FROM ($history) GROUP BY ALL)
), scaled AS (
    SELECT *, median(abs(avg_latency_ms - median_latency_ms)) OVER (PARTITION BY technology) AS mad_ms FROM centred
)
SELECT *, 0.6745 * (avg_latency_ms - median_latency_ms) / nullif(mad_ms, 0) AS score,
       coalesce(score > 3.5, false) AS is_abnormal
FROM scaled
