SELECT symbol, {{parts/fence_measures}}
FROM captured_trades
WHERE symbol IS NOT NULL AND isfinite(price)
GROUP BY symbol
