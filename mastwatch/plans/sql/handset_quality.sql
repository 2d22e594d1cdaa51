SELECT handset_model, count(*) AS event_count, count(DISTINCT subscriber_id) AS subscriber_count,
       avg(signal_strength_dbm) AS mean_signal_dbm, sum(poor)::BIGINT AS poor_count, sum(usual) AS expected_poor_count
FROM (SELECT *, avg(poor) OVER (PARTITION BY tower_id, technology) AS usual FROM ($history))
LEFT JOIN subscribers USING (subscriber_id)
GROUP BY handset_model
