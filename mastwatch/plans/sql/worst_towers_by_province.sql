SELECT week_start, province,
       row_number() OVER (PARTITION BY week_start, province ORDER BY poor_share DESC, event_count DESC, tower_id) AS place,
       tower_id, event_count, poor_share
FROM (
    SELECT date_trunc('week', event_date)::DATE AS week_start, province, tower_id,
           count(*) AS event_count, sum(poor) / count(*) AS poor_share
    FROM ($history)
    GROUP BY ALL
)
WHERE event_count >= 10
QUALIFY place <= 3
