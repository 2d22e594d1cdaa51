WITH events AS ($history),
splits AS (
    SELECT tower_id, shift_date,
           count(*) FILTER (event_date < shift_date) AS before_count,
           count(*) FILTER (event_date >= shift_date) AS after_count,
           favg(latency_ms) FILTER (event_date < shift_date) AS before_latency_ms,
           favg(latency_ms) FILTER (event_date >= shift_date) AS after_latency_ms
    FROM events JOIN (SELECT DISTINCT tower_id, event_date AS shift_date FROM events) USING (tower_id)
    GROUP BY ALL
)
SELECT *
FROM splits
WHERE before_count >= 10 AND after_count >= 10
QUALIFY row_number() OVER (
    PARTITION BY tower_id
    ORDER BY round(after_latency_ms - before_latency_ms, 10) ** 2
                 * (before_count * after_count) / (before_count + after_count) DESC,
             shift_date) = 1
