(regexp_full_match(timestamp_text, '\d{4}-\d\d-\d\d([T ]\d\d:[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?')
 AND timestamp_text[1:4] > '0000'
 AND try_cast(timestamp_text[1:10] AS DATE) IS NOT NULL
 AND timestamp_text[12:13] < '24'
 AND regexp_extract(timestamp_text, '[+-](\d\d:\d\d)\z', 1) <= '18:00')
