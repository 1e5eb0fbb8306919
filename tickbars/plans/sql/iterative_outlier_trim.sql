WITH RECURSIVE trims AS (
    SELECT symbol, 0 AS rounds, count(*) AS total, list(price ORDER BY price) AS prices
    FROM captured_trades
    WHERE symbol IS NOT NULL AND isfinite(price)
    GROUP BY symbol
    UNION ALL
    SELECT symbol, rounds + 1, total, inside
    FROM (
        SELECT
            *,
            [p FOR p IN prices IF p BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)] AS inside
        FROM (
            SELECT *, prices[(len(prices) + 3) // 4] AS q1, prices[(3 * len(prices) + 3) // 4] AS q3
            FROM trims
        )
    )
    WHERE len(inside) < len(prices)
)
SELECT
    symbol,
    rounds,
    len(prices) AS kept,
    total - len(prices) AS removed,
    list_min(prices) AS min_price,
    list_max(prices) AS max_price,
    list_avg(prices) AS avg_price
FROM trims
QUALIFY rounds = max(rounds) OVER (PARTITION BY symbol)
