WITH bars AS (
    SELECT * FROM ({{parts/distinct_bars}}) WHERE symbol IS NOT NULL AND isfinite(close)
),
series AS (
    SELECT
        symbol,
        unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 MINUTE)) AS moment
    FROM bars
    GROUP BY symbol, bar_date
),
carried AS (
    SELECT bars.*, moment, moment > window_start AS filled
    FROM series
    ASOF JOIN bars ON bars.symbol = series.symbol AND moment >= window_start
)
SELECT
    symbol,
    moment AS window_start,
    if(filled, close, open) AS open,
    if(filled, close, high) AS high,
    if(filled, close, low) AS low,
    close,
    if(filled, 0, volume) AS volume,
    if(filled, 0, trade_count) AS trade_count,
    filled
FROM carried
