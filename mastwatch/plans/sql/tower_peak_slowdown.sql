WITH sides AS (SELECT tower_id, is_peak_hour, $kpi FROM ($history) GROUP BY ALL)
SELECT tower_id, peak.event_count AS peak_count, rest.event_count AS offpeak_count,
       peak.avg_latency_ms AS peak_latency_ms, rest.avg_latency_ms AS offpeak_latency_ms,
       peak.avg_download_mb AS peak_download_mb, rest.avg_download_mb AS offpeak_download_mb,
       round(peak.avg_latency_ms - rest.avg_latency_ms, 2) AS added_latency_ms,
       rank() OVER (ORDER BY added_latency_ms DESC) AS slowdown_rank
FROM sides AS peak JOIN sides AS rest USING (tower_id)
WHERE peak.is_peak_hour AND NOT rest.is_peak_hour
