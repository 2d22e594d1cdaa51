SELECT tower_id, event_date,
       count(*) OVER this AS week_count, avg(latency_ms) OVER this AS week_latency_ms,
       avg(poor) OVER this AS week_poor_share,
       count(*) OVER earlier AS prior_count, avg(latency_ms) OVER earlier AS prior_latency_ms,
       avg(poor) OVER earlier AS prior_poor_share
FROM ($history)
WINDOW this AS (PARTITION BY tower_id ORDER BY event_date RANGE INTERVAL 6 DAY PRECEDING),
       earlier AS (PARTITION BY tower_id ORDER BY event_date
                   RANGE BETWEEN INTERVAL 13 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING)
QUALIFY row_number() OVER (PARTITION BY tower_id, event_date) = 1
