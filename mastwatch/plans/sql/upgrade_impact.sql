WITH dated AS (
    SELECT *, min(publish_ts) FILTER (technology = '5G') OVER (PARTITION BY tower_id) AS upgraded_ts FROM ($history)
), sides AS (
    SELECT *, technology = '4G' AND publish_ts < upgraded_ts AS is_old,
           is_old AND publish_ts >= upgraded_ts - INTERVAL 7 DAY AS is_before,
           technology = '5G' AND publish_ts < upgraded_ts + INTERVAL 7 DAY AS is_after
    FROM dated
)
SELECT tower_id, upgraded_ts,
       count(*) FILTER (is_before) AS before_count, count(*) FILTER (is_after) AS after_count,
       avg(download_mb) FILTER (is_before) AS before_download_mb, avg(download_mb) FILTER (is_after) AS after_download_mb,
       avg(latency_ms) FILTER (is_before) AS before_latency_ms, avg(latency_ms) FILTER (is_after) AS after_latency_ms,
       avg(poor) FILTER (is_before) AS before_poor_share, avg(poor) FILTER (is_after) AS after_poor_share
FROM sides
GROUP BY tower_id, upgraded_ts
HAVING bool_or(is_old)
