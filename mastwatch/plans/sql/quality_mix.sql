SELECT province, technology, network_quality, count(*) AS event_count,
       count(*) / sum(count(*)) OVER (PARTITION BY province, technology) AS share
FROM ($history)
GROUP BY province, technology, network_quality
