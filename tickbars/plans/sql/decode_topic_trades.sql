SELECT
    topic,
    partition_no,
    record_offset,
    symbol,
    price,
    quantity,
    trade_time,
    buyer_maker,
    trade_id,
    epoch_ms(trade_time) AS event_time
FROM ({{parts/decoded_topic}})
