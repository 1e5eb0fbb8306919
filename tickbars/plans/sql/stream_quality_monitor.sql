SELECT
    topic,
    date_trunc('minute', arrived_at AT TIME ZONE 'UTC') AS minute_start,
    count(*) AS records,
    count(*) FILTER (doc IS NULL) AS undecodable,
    count(*) FILTER (doc IS NOT NULL AND usable IS NOT TRUE) AS incomplete,
    count(*) FILTER (usable) AS valid,
    count(*) FILTER (usable AND epoch_us(arrived_at) > (trade_time + 30000) * 1000) AS delayed
FROM (SELECT *, {{parts/is_usable}} AS usable FROM ({{parts/decoded_topic}}))
GROUP BY topic, minute_start
