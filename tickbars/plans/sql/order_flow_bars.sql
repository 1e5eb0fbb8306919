SELECT
    symbol,
    date_trunc('minute', epoch_ms(trade_time)) AS window_start,
    count(*) FILTER (NOT buyer_maker) AS buy_trades,
    count(*) FILTER (buyer_maker) AS sell_trades,
    coalesce(sum(quantity) FILTER (NOT buyer_maker), 0) AS buy_volume,
    coalesce(sum(quantity) FILTER (buyer_maker), 0) AS sell_volume,
    coalesce(sum(quantity) FILTER (buyer_maker IS NULL), 0) AS unknown_volume,
    buy_volume / nullif(buy_volume + sell_volume, 0) AS buy_share
FROM ({{parts/finite_trades}})
WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND quantity > 0
GROUP BY symbol, window_start
