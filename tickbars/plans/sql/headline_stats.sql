SELECT
    symbol,
    window_start,
    close,
    vwap,
    CASE WHEN open = 0 THEN 0 ELSE (close - open) / open * 100 END AS change_pct,
    CASE WHEN change_pct >= 0 THEN 'up' ELSE 'down' END AS direction,
    high,
    low,
    volume,
    trade_count,
    change_pct::VARCHAR::DECIMAL(30, 3)::DOUBLE AS change_shown,
    volume::VARCHAR::DECIMAL(30, 4)::DOUBLE AS volume_shown
FROM ({{parts/served_items}})
WHERE from_last = 1
