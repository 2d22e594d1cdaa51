WITH live AS ($live)
SELECT tower_id, $kpi, starts AS window_start, starts + INTERVAL 5 MINUTE AS window_end
FROM (SELECT *, window_start - to_minutes(unnest(range(5))) AS starts FROM live)
WHERE starts + INTERVAL 5 MINUTE <= $watermark
GROUP BY tower_id, starts
