SELECT
    symbol,
    bar_date,
    count(*) AS bars,
    count(log_return) AS return_count,
    sqrt(sum(log_return * log_return)) AS realized_volatility,
    max((peak - close) / peak * 100) AS max_drawdown_pct
FROM (
    SELECT *, max(close) OVER (PARTITION BY symbol, bar_date ORDER BY window_start) AS peak
    FROM ({{parts/minute_returns}})
)
GROUP BY symbol, bar_date
