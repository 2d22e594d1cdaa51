WITH RECURSIVE degraded AS (
    SELECT event_date, tower_id FROM (SELECT event_date, tower_id, $kpi FROM ($history) GROUP BY ALL) WHERE $is_degraded
), links AS (
    SELECT unnest([from_tower_id, to_tower_id]) AS here, unnest([to_tower_id, from_tower_id]) AS there
    FROM ($handover_matrix)
), reach AS (
    SELECT event_date, tower_id, tower_id AS member FROM degraded
    UNION
    SELECT reach.event_date, reach.tower_id, there
    FROM reach
    JOIN links ON here = member
    JOIN degraded ON degraded.event_date = reach.event_date AND degraded.tower_id = there
)
SELECT event_date, tower_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
