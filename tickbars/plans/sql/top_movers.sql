WITH hours AS (
    SELECT
        symbol,
        date_trunc('hour', window_start) AS hour_start,
        first(open ORDER BY window_start) AS open,
        last(close ORDER BY window_start) AS close
    FROM ({{parts/finite_bars}})
    WHERE symbol IS NOT NULL AND open > 0 AND close > 0
    GROUP BY symbol, hour_start
),
moves AS (
    SELECT
        *,
        (close - open) / open * 100 AS change_pct,
        CASE WHEN close >= open THEN 'up' ELSE 'down' END AS direction
    FROM hours
)
SELECT
    hour_start,
    direction,
    row_number() OVER strongest::INTEGER AS place,
    symbol,
    open,
    close,
    change_pct
FROM moves
WINDOW strongest AS (PARTITION BY hour_start, direction ORDER BY abs(change_pct) DESC, symbol)
QUALIFY place <= 10
