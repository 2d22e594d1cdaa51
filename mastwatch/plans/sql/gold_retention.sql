WITH history AS (
    SELECT *, publish_ts::DATE < max(publish_ts::DATE) OVER () - 6 AS is_expired FROM ($history)
)
SELECT * EXCLUDE (event_count) FROM (
    SELECT tower_id,
           count(*) FILTER (NOT is_expired) AS kept_count,
           count(*) FILTER (is_expired) AS expired_count,
           count(DISTINCT publish_ts::DATE) FILTER (is_expired) AS summary_days,
           $kpi,
           avg(poor) AS poor_share
    FROM history
    GROUP BY tower_id
)
