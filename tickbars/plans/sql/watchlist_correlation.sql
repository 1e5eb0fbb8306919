WITH returns AS (SELECT * FROM ({{parts/minute_returns}}) WHERE log_return IS NOT NULL)
SELECT
    x.symbol AS listed_symbol,
    y.symbol,
    count(*) AS shared_minutes,
    CASE WHEN count(DISTINCT x.log_return) > 1 AND count(DISTINCT y.log_return) > 1
        THEN corr(y.log_return, x.log_return) END AS correlation,
    CASE WHEN count(DISTINCT x.log_return) > 1
        THEN regr_slope(y.log_return, x.log_return) END AS beta
FROM returns AS x
JOIN returns AS y ON y.window_start = x.window_start AND y.symbol <> x.symbol
WHERE x.symbol IN (SELECT symbol FROM ({{parts/listed_symbols}}))
GROUP BY x.symbol, y.symbol
HAVING count(*) >= 5
