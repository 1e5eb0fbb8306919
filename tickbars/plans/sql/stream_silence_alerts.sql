WITH moments AS (
    SELECT DISTINCT symbol, trade_time
    FROM ({{parts/decoded_topic}})
    WHERE symbol IS NOT NULL AND trade_time IS NOT NULL
)
SELECT
    symbol,
    trade_time AS last_trade_ms,
    lead(trade_time) OVER (PARTITION BY symbol ORDER BY trade_time) AS resumed_ms
FROM moments
QUALIFY max(trade_time) OVER () - 30000 - trade_time > 300000
    AND (resumed_ms IS NULL OR resumed_ms - trade_time > 300000)
