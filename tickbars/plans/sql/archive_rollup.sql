SELECT
    width_minutes,
    symbol,
    time_bucket(to_minutes(width_minutes), minute_start) AS window_start,
    first(open ORDER BY minute_start) FILTER (open IS NOT NULL) AS open,
    max(high) AS high,
    min(low) AS low,
    last(close ORDER BY minute_start) FILTER (close IS NOT NULL) AS close,
    sum(volume) AS volume,
    sum(trade_count)::BIGINT AS trade_count,
    sum(vwap * volume) FILTER (volume > 0)
        / sum(volume) FILTER (volume > 0 AND vwap IS NOT NULL) AS vwap,
    count(*) AS bars
FROM (
    SELECT * RENAME (window_start AS minute_start), unnest([5, 60, 1440]) AS width_minutes
    FROM ({{parts/finite_bars}})
)
WHERE symbol IS NOT NULL
GROUP BY 1, 2, 3
