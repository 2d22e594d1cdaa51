WITH deliveries AS ($deliveries), live AS ($live), counted AS (SELECT * FROM live)
SELECT layer, publish_date, count(*) AS row_count, sum(events)::BIGINT AS event_count
FROM ($layer_rows)
GROUP BY ALL
