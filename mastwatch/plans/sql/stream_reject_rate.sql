WITH live AS (SELECT *, date_trunc('minute', publish_ts) AS window_start FROM ($judged_deliveries))
SELECT window_start, count(*) AS delivery_count, count(*) - count(reject_reason) AS valid_count,
       count(*) FILTER (reject_reason = 'bad_encoding') AS bad_encoding,
       count(*) FILTER (reject_reason = 'malformed') AS malformed,
       count(*) FILTER (reject_reason = 'missing_field') AS missing_field,
       count(*) FILTER (reject_reason = 'non_finite') AS non_finite,
       count(*) FILTER (reject_reason = 'negative_value') AS negative_value,
       count(*) FILTER (reject_reason = 'out_of_range') AS out_of_range,
       count(*) FILTER (reject_reason = 'bad_timestamp') AS bad_timestamp,
       count(reject_reason) / count(*) AS reject_share
FROM live
WHERE window_start + INTERVAL 1 MINUTE <= $watermark
GROUP BY window_start
