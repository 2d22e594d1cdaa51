WITH judged AS (SELECT tower_id, $first_fault AS fault FROM network_events)
SELECT tower_id, count(*) AS row_count, count(fault) AS rejected_count, count(fault) / count(*) AS reject_share,
       first(fault ORDER BY frequency DESC, fault) AS top_reason,
       count(*) >= 30 AND count(fault) / count(*) > (SELECT 2 * count(fault) / count(*) FROM judged) AS is_suspect
FROM (SELECT *, count(fault) OVER (PARTITION BY tower_id, fault) AS frequency FROM judged)
GROUP BY tower_id
