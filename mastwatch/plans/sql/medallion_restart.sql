SELECT 1::BIGINT AS run_no, layer, row_count, event_count FROM ($first_half_totals)
UNION ALL
SELECT unnest([2, 3]), layer, row_count, event_count FROM ($medallion_stream)
