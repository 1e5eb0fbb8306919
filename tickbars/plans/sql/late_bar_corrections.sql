SELECT * EXCLUDE (avg_price)
FROM (
    SELECT
        symbol,
        window_start,
        count(*) FILTER (overdue_ms >= 30000) AS late_trades,
        {{parts/bar_measures}}
    FROM ({{parts/overdue_trades}})
    GROUP BY symbol, window_start
)
WHERE late_trades > 0
