SELECT
    allowance_seconds,
    count(trade_time) AS trades,
    count(*) FILTER (overdue_ms >= allowance_seconds * 1000) AS late_trades,
    count(DISTINCT (symbol, window_start)) FILTER (overdue_ms >= allowance_seconds * 1000)
        AS bars_affected
FROM (SELECT unnest([0, 30, 60, 120, 300, 1800]) AS allowance_seconds)
LEFT JOIN ({{parts/overdue_trades}}) ON true
GROUP BY allowance_seconds
