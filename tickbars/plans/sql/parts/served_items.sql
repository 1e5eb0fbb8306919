SELECT
    symbol,
    window_start,
    coalesce(open, 0)::DOUBLE AS open,
    coalesce(high, 0)::DOUBLE AS high,
    coalesce(low, 0)::DOUBLE AS low,
    coalesce(close, 0)::DOUBLE AS close,
    coalesce(volume, 0)::DOUBLE AS volume,
    coalesce(vwap, 0)::DOUBLE AS vwap,
    coalesce(trade_count, 0) AS trade_count,
    row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS from_first,
    row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC) AS from_last
FROM stored_bars
