SELECT is_peak_hour, $kpi, avg(poor) AS poor_share FROM ($history) GROUP BY ALL
