SELECT publish_ts::DATE AS publish_date, count(*) AS bronze_count, count(*) - count(reject_reason) AS silver_count,
       count(reject_reason) AS quarantine_count, 0::BIGINT AS missing_count, 0::BIGINT AS surplus_count
FROM ($judged_deliveries)
GROUP BY ALL
