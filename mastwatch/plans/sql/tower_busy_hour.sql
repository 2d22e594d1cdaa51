WITH events AS (
    SELECT tower_id, event_date, "timestamp", printf('%.6f', total_throughput)::DECIMAL(38, 6) AS traffic
    FROM ($history)
), candidates AS (
    SELECT *, "timestamp" >= busy_start AND "timestamp" < busy_start + INTERVAL 1 HOUR AS inside
    FROM (SELECT *, event_date + to_minutes(15 * unnest(range(93))) AS busy_start FROM events)
), spans AS (
    SELECT tower_id, event_date, busy_start, count(*) FILTER (inside) AS busy_count,
           coalesce(sum(traffic) FILTER (inside), 0) AS busy, sum(traffic) AS whole_day
    FROM candidates
    GROUP BY ALL
)
SELECT tower_id, event_date, busy_start, busy_count, busy::DOUBLE AS busy_traffic_mb, whole_day::DOUBLE AS day_traffic_mb
FROM spans
QUALIFY row_number() OVER (PARTITION BY tower_id, event_date ORDER BY busy DESC, busy_start) = 1
