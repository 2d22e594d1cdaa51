SELECT * REPLACE (timezone('UTC', publish_ts) AS publish_ts, timezone('UTC', receive_ts) AS receive_ts),
       try(decode(payload)) AS message
FROM bus_messages
