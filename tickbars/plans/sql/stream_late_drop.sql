SELECT
    symbol,
    window_start,
    count(*) AS trade_count,
    sum(quantity) AS volume,
    max(price) AS high,
    min(price) AS low
FROM ({{parts/hourly_batches}})
WHERE closed AND NOT dropped
GROUP BY symbol, window_start
