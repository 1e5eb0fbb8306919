SELECT
    symbol,
    window_start,
    count(*) OVER recent AS bars_used,
    avg(close) OVER recent AS mean_close,
    list_stddev_samp(list(close) OVER recent) AS stddev_close,
    list_reduce(list(close) OVER history, lambda mean, x: 2 / 21 * x + 19 / 21 * mean) AS ema_close
FROM ({{parts/finite_bars}})
WHERE symbol IS NOT NULL AND close IS NOT NULL
WINDOW
    history AS (PARTITION BY symbol ORDER BY window_start),
    recent AS (PARTITION BY symbol ORDER BY window_start RANGE INTERVAL 19 MINUTES PRECEDING)
