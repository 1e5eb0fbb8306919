SELECT
    symbol,
    trade_time,
    trade_id,
    price,
    quantity,
    count(*) OVER (PARTITION BY symbol) AS trades_seen
FROM ({{parts/decoded_shards}})
WHERE {{parts/is_usable}}
QUALIFY trades_seen = row_number() OVER (
    PARTITION BY symbol ORDER BY trade_time, trade_id NULLS FIRST, price, quantity
)
