-- The layers after the deliveries of the first half of the publish span.
WITH cut AS (
    SELECT make_timestamp((min(epoch_us(publish_ts)) + max(epoch_us(publish_ts))) >> 1) FROM bus_messages
), deliveries AS (
    SELECT * FROM ($deliveries) WHERE publish_ts < (FROM cut)
), live AS (
    SELECT * FROM ($live) WHERE publish_ts < (FROM cut)
)
SELECT * FROM ($live_layer_totals)
