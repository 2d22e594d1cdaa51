-- The valid rows of the table "typed", with their features.
WITH clocked AS (
    SELECT *,
           try_cast(regexp_extract(timestamp_text, '^.{10}(.{9}(\.\d{1,6})?)?') AS TIMESTAMP) AS written,
           regexp_extract(timestamp_text, '[+-]\d\d:\d\d\z') AS zone_text
    FROM typed
    WHERE ($first_fault) IS NULL
)
SELECT *,
       CASE WHEN signal_strength_dbm >= -75 THEN 'Excellent'
            WHEN signal_strength_dbm >= -90 THEN 'Good' ELSE 'Poor' END AS signal_level,
       CASE WHEN latency_ms < 20 THEN 'Low' WHEN latency_ms < 50 THEN 'Medium' ELSE 'High' END AS latency_category,
       CASE WHEN packet_loss < 0.5 THEN 'Low' WHEN packet_loss < 2 THEN 'Medium' ELSE 'High' END AS packet_loss_category,
       CASE WHEN download_mb >= 300 AND latency_ms <= 15 AND packet_loss <= 0.5 THEN 'Excellent'
            WHEN download_mb >= 100 AND latency_ms <= 40 AND packet_loss <= 1 THEN 'Good'
            ELSE 'Poor' END AS network_quality,
       (network_quality = 'Poor')::INTEGER AS poor,
       printf('%.2f', download_mb / nullif(upload_mb, 0))::DOUBLE AS throughput_ratio,
       download_mb + upload_mb AS total_throughput,
       printf('%.4f', upload_mb / nullif(download_mb, 0))::DOUBLE AS upload_ratio,
       hour(written) AS hour,
       dayname(written) AS day_of_week,
       hour(written) BETWEEN 18 AND 22 AS is_peak_hour,
       written - coalesce(try_cast(ltrim(zone_text, '+') || ':00' AS INTERVAL), INTERVAL 0 HOUR) AS "timestamp",
       "timestamp"::DATE AS event_date
FROM clocked
