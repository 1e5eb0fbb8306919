SELECT
    message_id,
    connection_id,
    CASE
        WHEN doc IS NULL THEN 'undecodable'
        WHEN message_type IS DISTINCT FROM 'match' THEN NULL
        WHEN product_id IS NULL THEN 'bad_product'
        WHEN price IS NULL THEN 'bad_price'
        WHEN quantity IS NULL THEN 'bad_size'
        WHEN trade_time IS NULL THEN 'bad_time'
        WHEN buyer_maker IS NULL THEN 'bad_side'
        WHEN trade_id IS NULL THEN 'bad_trade_id'
    END AS reason
FROM ({{parts/normalised_messages}})
WHERE reason IS NOT NULL
