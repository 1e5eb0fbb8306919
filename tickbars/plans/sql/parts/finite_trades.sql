SELECT * REPLACE (
    CASE WHEN isfinite(price) THEN price END AS price,
    CASE WHEN isfinite(quantity) THEN quantity END AS quantity
)
FROM captured_trades
