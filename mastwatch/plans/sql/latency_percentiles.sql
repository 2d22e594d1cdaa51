SELECT province, technology, n AS event_count, sorted[ceil(50 * n / 100)::BIGINT] AS p50_ms,
       sorted[ceil(95 * n / 100)::BIGINT] AS p95_ms, sorted[ceil(99 * n / 100)::BIGINT] AS p99_ms, sorted[n] AS max_ms
FROM (SELECT province, technology, count(*) AS n, list_sort(list(latency_ms)) AS sorted FROM ($history) GROUP BY ALL)
