SELECT
    symbol,
    trade_id + 1 AS first_missing_id,
    lead(trade_id) OVER ids - 1 AS last_missing_id,
    last_missing_id - trade_id AS missing_trades,
    max(trade_time) AS before_ms,
    lead(min(trade_time)) OVER ids AS after_ms
FROM captured_trades
WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
GROUP BY symbol, trade_id
WINDOW ids AS (PARTITION BY symbol ORDER BY trade_id)
QUALIFY missing_trades > 0
