SELECT tower_id, $kpi, window_start, window_end,
       count(*) FILTER (receive_ts >= window_end + INTERVAL 2 MINUTE) AS late_count,
       CASE WHEN late_count = 0 THEN 'unchanged' WHEN late_count = count(*) THEN 'inserted' ELSE 'updated' END AS repair
FROM ($live)
GROUP BY tower_id, window_start, window_end
