WITH reported AS (
    SELECT tower_id, province, technology, count(*) OVER (PARTITION BY tower_id) AS sent
    FROM ($history)
    QUALIFY row_number() OVER (PARTITION BY tower_id ORDER BY publish_ts DESC, message_id DESC) = 1
)
SELECT tower_id, coalesce(sent, 0) AS event_count,
       towers.province AS registered_province, towers.technology AS registered_technology,
       reported.province AS reported_province, reported.technology AS reported_technology,
       CASE WHEN towers.tower_id IS NULL THEN 'unregistered'
            WHEN sent IS NULL THEN 'silent'
            WHEN towers.province IS DISTINCT FROM reported.province
              OR towers.technology IS DISTINCT FROM reported.technology THEN 'mismatch'
            ELSE 'ok' END AS status
FROM towers FULL JOIN reported USING (tower_id)
