SELECT
    symbol,
    strftime(window_start, '%Y-%m-%dT%H:%M:%SZ') AS window_start,
    strftime(window_end, '%Y-%m-%dT%H:%M:%SZ') AS window_end,
    try_cast(printf('%.2f', open) AS DECIMAL(18, 2)) AS open,
    try_cast(printf('%.2f', high) AS DECIMAL(18, 2)) AS high,
    try_cast(printf('%.2f', low) AS DECIMAL(18, 2)) AS low,
    try_cast(printf('%.2f', close) AS DECIMAL(18, 2)) AS close,
    try_cast(printf('%.6f', volume) AS DECIMAL(24, 6)) AS volume,
    trade_count,
    try_cast(printf('%.2f', vwap) AS DECIMAL(18, 2)) AS vwap,
    try_cast(printf('%.2f', avg_price) AS DECIMAL(18, 2)) AS avg_price
FROM ({{parts/finite_bars}})
WHERE symbol IS NOT NULL
