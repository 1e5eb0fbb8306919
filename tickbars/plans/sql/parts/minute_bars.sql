SELECT
    symbol,
    date_trunc('minute', epoch_ms(trade_time)) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    {{parts/bar_measures}}
FROM trades
GROUP BY symbol, window_start
