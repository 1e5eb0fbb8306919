WITH benchmarked AS (
    SELECT *, sum(price * quantity) OVER bar / sum(quantity) OVER bar AS benchmark
    FROM captured_trades
    WHERE {{parts/is_usable}} AND price > 0 AND quantity > 0
    WINDOW bar AS (PARTITION BY symbol, trade_time // 60000)
)
SELECT
    symbol,
    date_trunc('hour', epoch_ms(trade_time)) AS hour_start,
    CASE buyer_maker WHEN true THEN 'sell' WHEN false THEN 'buy' ELSE 'unknown' END AS side,
    count(*) AS trades,
    sum(quantity) AS volume,
    sum(quantity * price / benchmark) / sum(quantity) AS price_to_vwap
FROM benchmarked
GROUP BY ALL
