SELECT grain, date_trunc(grain, "timestamp")::TIMESTAMP AS period_start, $kpi, avg(poor) AS poor_share
FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM ($history))
GROUP BY ALL
