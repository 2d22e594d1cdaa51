SELECT tower_id, event_date, $kpi, sum(poor)::BIGINT AS poor_count,
       count(DISTINCT date_trunc('week', publish_ts)) AS load_count
FROM ($history)
GROUP BY ALL
