WITH sides AS (
    SELECT 1 AS old, 0 AS new, $reading_columns FROM ($history)
    UNION ALL
    SELECT 0, 1, $reading_columns FROM ($live)
), gaps AS (
    SELECT technology, measure, old, new,
           abs(sum(old) OVER up_to / nullif(sum(old) OVER whole, 0)
             - sum(new) OVER up_to / nullif(sum(new) OVER whole, 0)) AS gap
    FROM sides UNPIVOT (x FOR measure IN (download_mb, upload_mb, latency_ms, packet_loss, signal_strength_dbm))
    WINDOW whole AS (PARTITION BY technology, measure), up_to AS (PARTITION BY technology, measure ORDER BY x)
)
SELECT technology, measure, sum(old)::BIGINT AS history_count, sum(new)::BIGINT AS live_count, max(gap) AS max_gap
FROM gaps
WHERE gap IS NOT NULL
GROUP BY ALL
