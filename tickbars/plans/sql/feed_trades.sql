SELECT
    message_id,
    replace(product_id, '-', '') AS symbol,
    price,
    quantity,
    trade_time,
    buyer_maker,
    trade_id,
    epoch_us(received_at) // 1000 AS capture_time
FROM ({{parts/normalised_messages}})
WHERE message_type = 'match'
    AND product_id IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
    AND trade_time IS NOT NULL AND buyer_maker IS NOT NULL AND trade_id IS NOT NULL
