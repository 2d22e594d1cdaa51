SELECT publish_ts::DATE AS publish_date, count(*) AS rows_before, count(closed_on) AS rows_deleted,
       count(*) - count(closed_on) AS rows_after,
       count(DISTINCT subscriber_id) FILTER (closed_on IS NOT NULL) AS subscribers_erased
FROM ($history) LEFT JOIN subscribers USING (subscriber_id)
GROUP BY ALL
