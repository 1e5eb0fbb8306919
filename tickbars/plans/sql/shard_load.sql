WITH counted AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY stream_name) AS in_stream,
        count(*) OVER (PARTITION BY stream_name, shard_id, partition_key) AS of_key,
        count(*) OVER (PARTITION BY stream_name, shard_id, epoch_us(arrived_at) // 1000000)
            AS in_second
    FROM shard_records
)
SELECT
    stream_name,
    shard_id,
    count(*) AS records,
    sum(octet_length(payload))::BIGINT AS payload_bytes,
    count(*) / max(in_stream) AS stream_share,
    max(in_second) AS peak_per_second,
    first(partition_key ORDER BY of_key DESC, partition_key) AS top_key,
    max(of_key) AS top_key_records
FROM counted
GROUP BY stream_name, shard_id
