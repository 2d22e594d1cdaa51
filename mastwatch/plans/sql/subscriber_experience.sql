SELECT subscriber_id, count(tower_id) AS event_count, count(DISTINCT event_date) AS active_days,
       count(DISTINCT tower_id) AS tower_count, coalesce(sum(total_throughput), 0) AS total_mb,
       avg(latency_ms) AS mean_latency_ms, avg(poor) AS poor_share,
       first(tower_id ORDER BY visits DESC, tower_id) AS main_tower_id
FROM subscribers
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY subscriber_id, tower_id) AS visits FROM ($history)) USING (subscriber_id)
GROUP BY subscriber_id
