-- The table "deliveries" with its parse status and event fields.
WITH members AS ($json_members),
objects AS (
    SELECT delivery_id,
           map_from_entries(list((key, value ->> '$'))) AS fields,
           bool_or(key IN ('download_mb', 'upload_mb', 'latency_ms', 'packet_loss', 'signal_strength_dbm')
                   AND type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')) AS has_wrong_type
    FROM members
    GROUP BY delivery_id
), judged AS (
    SELECT deliveries.*,
           CASE WHEN message IS NULL THEN 'bad_encoding'
                WHEN has_wrong_type OR NOT $is_json_object THEN 'malformed'
                ELSE 'parsed' END AS status,
           CASE WHEN status = 'parsed' THEN fields END AS f
    FROM deliveries LEFT JOIN objects USING (delivery_id)
)
SELECT * EXCLUDE (f),
       f['event_id'] AS event_id, f['subscriber_id'] AS subscriber_id, f['tower_id'] AS tower_id,
       f['province'] AS province, f['technology'] AS technology,
       f['download_mb']::DOUBLE AS download_mb, f['upload_mb']::DOUBLE AS upload_mb,
       f['latency_ms']::DOUBLE AS latency_ms, f['packet_loss']::DOUBLE AS packet_loss,
       f['signal_strength_dbm']::DOUBLE AS signal_strength_dbm, f['timestamp'] AS timestamp_text
FROM judged
