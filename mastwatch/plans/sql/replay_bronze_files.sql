WITH deliveries AS MATERIALIZED (
    SELECT row_number() OVER () AS delivery_id, message
    FROM (SELECT unnest(regexp_split_to_array(line_text, '\r\n|\r|\n')) AS message FROM archive_lines)
), typed AS ($parsed)
SELECT tower_id, $kpi,
       date_trunc('minute', "timestamp") AS window_start,
       date_trunc('minute', "timestamp") + INTERVAL 1 MINUTE AS window_end
FROM ($enriched)
GROUP BY ALL
