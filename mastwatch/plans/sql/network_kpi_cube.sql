SELECT event_date, province, technology, is_peak_hour, $kpi,
       count(DISTINCT subscriber_id) AS subscriber_count, avg(poor) AS poor_share
FROM ($history)
GROUP BY CUBE (event_date, province, technology, is_peak_hour)
HAVING count(*) > 0
