WITH counted AS (
    SELECT *, date_trunc('minute', "timestamp") AS starts
    FROM ($live)
    WHERE "timestamp" <= publish_ts + INTERVAL 60 SECOND
)
SELECT tower_id, $kpi, starts AS window_start, starts + INTERVAL 1 MINUTE AS window_end
FROM counted
WHERE starts + INTERVAL 1 MINUTE <= (SELECT max("timestamp") - INTERVAL 2 MINUTE FROM counted)
GROUP BY tower_id, starts
