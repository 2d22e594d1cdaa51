SELECT date_trunc('minute', publish_ts) AS window_start,
       unnest(coalesce(string_split(message, chr(10)), [NULL])) AS line_text,
       CASE WHEN message IS NULL THEN payload END AS undecoded
FROM ($deliveries)
