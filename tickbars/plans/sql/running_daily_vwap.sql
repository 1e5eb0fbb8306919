SELECT
    symbol,
    window_start,
    sum(volume) OVER so_far AS day_volume,
    sum(trade_count) OVER so_far::BIGINT AS day_trades,
    sum(vwap * volume) OVER so_far / day_volume AS day_vwap
FROM ({{parts/finite_bars}})
WHERE symbol IS NOT NULL AND vwap IS NOT NULL AND volume > 0
WINDOW so_far AS (PARTITION BY symbol, bar_date ORDER BY window_start)
