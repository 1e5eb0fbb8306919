SELECT * REPLACE (
    CASE WHEN isfinite(open) THEN open END AS open,
    CASE WHEN isfinite(high) THEN high END AS high,
    CASE WHEN isfinite(low) THEN low END AS low,
    CASE WHEN isfinite(close) THEN close END AS close,
    CASE WHEN isfinite(volume) THEN volume END AS volume,
    CASE WHEN isfinite(vwap) THEN vwap END AS vwap,
    CASE WHEN isfinite(avg_price) THEN avg_price END AS avg_price
)
FROM ({{parts/distinct_bars}})
