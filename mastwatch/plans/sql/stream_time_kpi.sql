WITH live AS ($live)
SELECT hour, day_of_week, is_peak_hour, $kpi, window_start, window_end
FROM live
WHERE window_end <= $watermark
GROUP BY ALL
