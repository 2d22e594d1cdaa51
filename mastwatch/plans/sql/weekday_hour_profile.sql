SELECT hour, day_of_week, is_peak_hour, $kpi, count(DISTINCT subscriber_id) AS subscriber_count,
       count(DISTINCT tower_id) AS tower_count, avg(poor) AS poor_share
FROM ($history)
GROUP BY ALL
