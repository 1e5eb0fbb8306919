SELECT
    symbol,
    count(*) AS records,
    min(price) AS min_price,
    max(price) AS max_price,
    avg(price) AS avg_price,
    stddev_samp(price) AS stddev_price,
    avg(quantity) AS avg_qty,
    max(trade_time) AS latest_ms
FROM ({{parts/decoded_lines}})
GROUP BY symbol
