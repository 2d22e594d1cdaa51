SELECT technology, (floor(signal_strength_dbm / 5) * 5)::BIGINT AS band_dbm, count(*) AS event_count,
       avg(download_mb) AS mean_download_mb, avg(latency_ms) AS mean_latency_ms,
       avg(packet_loss) AS mean_packet_loss, avg(poor) AS poor_share, max(stronger) AS coverage_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY technology ORDER BY signal_strength_dbm DESC) AS stronger FROM ($history))
GROUP BY ALL
