WITH events AS (
    SELECT tower_id, window_end,
           max(publish_ts) OVER (ORDER BY receive_ts RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS horizon
    FROM ($live)
)
SELECT delay_s, count(tower_id) AS late_count, count(tower_id) / (SELECT nullif(count(*), 0) FROM events) AS late_share,
       count(DISTINCT (window_end, tower_id)) FILTER (tower_id IS NOT NULL) AS affected_kpi_rows
FROM (SELECT unnest([0, 10, 30, 60, 120, 300, 900, 3600])::BIGINT AS delay_s)
LEFT JOIN events ON window_end <= horizon - to_seconds(delay_s)
GROUP BY delay_s
