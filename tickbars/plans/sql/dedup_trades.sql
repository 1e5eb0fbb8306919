SELECT *, count(*) OVER (PARTITION BY symbol, trade_id) AS copies
FROM ({{parts/finite_trades}})
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_id
    ORDER BY capture_time NULLS LAST, trade_time NULLS LAST, price NULLS LAST,
        quantity NULLS LAST, buyer_maker NULLS LAST
) = 1
