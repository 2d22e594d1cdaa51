WITH whole AS ($medallion_stream)
SELECT * FROM (
    SELECT 1::BIGINT AS stage_no, layer, 0 AS row_count, 0 AS event_count, 0 * tower_count AS tower_count
    FROM whole
    UNION ALL
    SELECT unnest([2, 3]), * FROM ($first_half_totals)
    UNION ALL
    SELECT 4, * FROM whole
)
WHERE layer LIKE 'gold%'
