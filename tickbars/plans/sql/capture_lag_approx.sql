SELECT count(lag_ms) AS measured, {{parts/lag_measures}}
FROM (SELECT capture_time - trade_time AS lag_ms FROM captured_trades)
