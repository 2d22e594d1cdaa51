SELECT tower_id, $kpi, window_start, window_end FROM ($live) GROUP BY ALL
