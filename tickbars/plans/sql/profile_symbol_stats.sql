SELECT
    symbol,
    count(*) AS records,
    count(DISTINCT trade_id) AS unique_trades,
    min(price) AS min_price,
    max(price) AS max_price,
    avg(price) AS avg_price,
    stddev_samp(price) AS stddev_price,
    avg(quantity) AS avg_qty
FROM ({{parts/finite_trades}})
GROUP BY symbol
