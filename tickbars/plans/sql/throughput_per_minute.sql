SELECT
    date_trunc('minute', arrived_at AT TIME ZONE 'UTC') AS minute_start,
    count(*) AS records,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    count(DISTINCT record_key) AS active_keys,
    max(in_second) AS peak_per_second
FROM (
    SELECT *, count(*) OVER (PARTITION BY epoch_us(arrived_at) // 1000000) AS in_second
    FROM topic_records
)
GROUP BY minute_start
