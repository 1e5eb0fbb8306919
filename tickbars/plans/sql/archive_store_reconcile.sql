SELECT
    symbol,
    strptime(window_start, '%Y-%m-%dT%H:%M:%SZ') AS window_start,
    CASE
        WHEN s.symbol IS NULL THEN 'only_archive'
        WHEN a.symbol IS NULL THEN 'only_store'
        WHEN a.trade_count IS DISTINCT FROM s.trade_count THEN 'count_differs'
        WHEN [a.open, a.high, a.low, a.close, a.volume, a.vwap, a.avg_price]
            IS DISTINCT FROM [s.open, s.high, s.low, s.close, s.volume, s.vwap, s.avg_price]
            THEN 'value_differs'
    END AS status,
    a.trade_count AS archive_count,
    s.trade_count AS store_count
FROM ({{parts/archived_items}}) AS a
FULL JOIN stored_bars AS s USING (symbol, window_start)
WHERE status IS NOT NULL
