WITH live AS (SELECT *, time_bucket(INTERVAL 30 MINUTE, receive_ts) AS batch FROM ($live)),
marks AS (
    SELECT batch,
           max(max(publish_ts)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 2 MINUTE AS mark
    FROM live
    GROUP BY batch
)
SELECT window_start, count(*) AS stored_count, count(*) FILTER (window_end <= mark) AS late_count,
       CASE WHEN window_end <= $watermark THEN count(*) FILTER (mark IS NULL OR window_end > mark) END AS kpi_count
FROM live JOIN marks USING (batch)
GROUP BY window_start, window_end
