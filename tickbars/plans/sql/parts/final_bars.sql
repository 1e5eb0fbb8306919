SELECT *
FROM ({{parts/minute_bars}})
WHERE epoch_ms(window_end) <= (SELECT max(trade_time) - 30000 FROM trades)
