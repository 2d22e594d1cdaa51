SELECT tower_id, episode_start, episode_end,
       count(*) FILTER (during) AS ticket_count,
       epoch(min(opened_ts) FILTER (during) - episode_start) / 60 AS minutes_to_ticket,
       CASE WHEN bool_or(was_open) THEN 'already_open' WHEN bool_or(during) THEN 'ticketed' ELSE 'missed' END AS coverage
FROM (
    SELECT *, opened_ts >= episode_start AND opened_ts < episode_end AS during,
           opened_ts < episode_start AND (closed_ts IS NULL OR closed_ts > episode_start) AS was_open
    FROM ($degradation_episodes) LEFT JOIN ($tickets) USING (tower_id)
)
GROUP BY tower_id, episode_start, episode_end
