WITH closes AS (SELECT * FROM ({{parts/finite_bars}}) WHERE symbol IS NOT NULL AND close > 0)
SELECT bar.*, ln(bar.close / previous.close) AS log_return
FROM closes AS bar
LEFT JOIN closes AS previous
    ON previous.symbol = bar.symbol AND previous.window_start = bar.window_start - INTERVAL 1 MINUTE
