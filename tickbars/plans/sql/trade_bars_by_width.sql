SELECT
    width_seconds,
    symbol,
    epoch_ms(trade_time - trade_time % (width_seconds * 1000)) AS window_start,
    window_start + to_seconds(width_seconds) AS window_end,
    {{parts/bar_measures}}
FROM (SELECT *, unnest([10, 300, 3600]) AS width_seconds FROM captured_trades)
WHERE {{parts/is_usable}}
GROUP BY width_seconds, symbol, window_start
