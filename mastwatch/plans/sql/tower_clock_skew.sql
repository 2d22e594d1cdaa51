SELECT tower_id, count(*) AS event_count, median(lag_us) / 1e6 AS median_lag_s,
       count(*) FILTER (lag_us < -60e6) AS future_count, count(*) FILTER (lag_us > 3600e6) AS stale_count,
       median_lag_s NOT BETWEEN -60 AND 60 AS is_skewed
FROM (SELECT tower_id, epoch_us(publish_ts) - epoch_us("timestamp") AS lag_us FROM ($history))
GROUP BY tower_id
