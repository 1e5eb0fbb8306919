WITH trades AS (
    SELECT *, date_trunc('hour', epoch_ms(trade_time)) AS hour_start
    FROM captured_trades
    WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND isfinite(price)
),
fences AS (
    SELECT symbol, hour_start, {{parts/fence_measures}} FROM trades GROUP BY symbol, hour_start
)
SELECT symbol, hour_start, trade_id, trade_time, price, lower_fence, upper_fence
FROM trades
JOIN fences USING (symbol, hour_start)
WHERE price < lower_fence OR price > upper_fence
