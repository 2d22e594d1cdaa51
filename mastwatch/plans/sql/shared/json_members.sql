-- The last top-level member of each name in the table "deliveries".
SELECT delivery_id, member.key, member.type, member.value
FROM (SELECT delivery_id, CASE WHEN $is_json_object THEN message ELSE '{}' END AS body FROM deliveries),
     json_each(body) AS member
QUALIFY row_number() OVER (PARTITION BY delivery_id, member.key ORDER BY member.id DESC) = 1
