SELECT
    topic,
    partition_no,
    record_offset,
    CASE
        WHEN doc IS NULL THEN 'undecodable'
        WHEN symbol IS NULL THEN 'bad_symbol'
        WHEN price IS NULL THEN 'bad_price'
        WHEN quantity IS NULL THEN 'bad_quantity'
        WHEN trade_time IS NULL THEN 'bad_trade_time'
    END AS reason,
    coalesce(octet_length(payload), 0) AS payload_bytes
FROM ({{parts/decoded_topic}})
WHERE reason IS NOT NULL
