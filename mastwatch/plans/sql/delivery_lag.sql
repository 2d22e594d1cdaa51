SELECT period_start, n AS delivery_count, sorted[ceil(50 * n / 100)::BIGINT] AS p50_lag_s,
       sorted[ceil(95 * n / 100)::BIGINT] AS p95_lag_s, sorted[ceil(99 * n / 100)::BIGINT] AS p99_lag_s,
       sorted[n] AS max_lag_s
FROM (
    SELECT time_bucket(INTERVAL 5 MINUTE, receive_ts) AS period_start, count(*) AS n,
           list_sort(list((epoch_us(receive_ts) - epoch_us(publish_ts)) / 1e6)) AS sorted
    FROM ($deliveries)
    GROUP BY ALL
)
