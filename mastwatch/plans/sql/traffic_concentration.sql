WITH ranked AS (
    SELECT traffic, ceil(100 * row_number() OVER (ORDER BY traffic DESC) / count(*) OVER ())::BIGINT AS top_percent
    FROM (SELECT sum(total_throughput) AS traffic FROM ($history) GROUP BY subscriber_id)
)
SELECT top_percent, count(*) AS subscriber_count, sum(traffic) AS traffic_mb,
       sum(sum(traffic)) OVER (ORDER BY top_percent) / nullif(sum(sum(traffic)) OVER (), 0) AS cumulative_share
FROM ranked
GROUP BY top_percent
