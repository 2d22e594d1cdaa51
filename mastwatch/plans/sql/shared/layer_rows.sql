-- One row per stored row of each layer, from the tables "deliveries", "live" and "counted".
SELECT 'bronze' AS layer, publish_ts::DATE AS publish_date, NULL::TEXT AS tower_id, 1 AS events FROM deliveries
UNION ALL
SELECT unnest(['silver', 'gold_events']), publish_ts::DATE, tower_id, 1 FROM live
UNION ALL
SELECT 'gold_tower_kpi', window_start::DATE, tower_id, count(*) FROM counted GROUP BY window_start, tower_id
UNION ALL
SELECT 'gold_time_kpi', window_start::DATE, NULL, count(*) FROM counted GROUP BY window_start, hour, day_of_week
