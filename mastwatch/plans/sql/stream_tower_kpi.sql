WITH live AS ($live)
SELECT tower_id, $kpi, window_start, window_end FROM live WHERE window_end <= $watermark GROUP BY ALL
