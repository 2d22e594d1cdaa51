WITH typed AS ($stored_rows),
texts AS (
    SELECT publish_ts, field, text IS NULL AS is_null, text = '' AS is_empty,
           field = 'timestamp_text' AND NOT is_real AS is_invalid
    FROM (SELECT *, $is_real_time AS is_real FROM typed)
    UNPIVOT INCLUDE NULLS (text FOR field IN (event_id, subscriber_id, tower_id, province, technology, timestamp_text))
), numbers AS (
    SELECT publish_ts, field, x IS NULL AS is_null, x,
           NOT CASE field WHEN 'packet_loss' THEN x BETWEEN 0 AND 100
                          WHEN 'signal_strength_dbm' THEN x BETWEEN -150 AND -30
                          ELSE x >= 0 AND x < 1e15 END AS is_invalid
    FROM typed
    UNPIVOT INCLUDE NULLS (x FOR field IN (download_mb, upload_mb, latency_ms, packet_loss, signal_strength_dbm))
)
SELECT publish_ts::DATE AS publish_date, field, count(*) AS row_count, count(*) FILTER (is_null) AS null_count,
       count(*) FILTER (is_empty) AS empty_count, count(*) FILTER (is_invalid AND NOT is_null) AS invalid_count,
       min(x) FILTER (NOT is_invalid) AS min_accepted, max(x) FILTER (NOT is_invalid) AS max_accepted
FROM (FROM texts UNION ALL BY NAME FROM numbers)
GROUP BY ALL
