WITH counted AS (SELECT * FROM live WHERE window_end <= $watermark)
SELECT layer, count(events) AS row_count, coalesce(sum(events), 0)::BIGINT AS event_count,
       CASE WHEN layer NOT IN ('bronze', 'gold_time_kpi') THEN count(DISTINCT tower_id) END AS tower_count
FROM (SELECT unnest(['bronze', 'silver', 'gold_events', 'gold_tower_kpi', 'gold_time_kpi']) AS layer)
LEFT JOIN ($layer_rows) USING (layer)
GROUP BY layer
