WITH bars AS (
    SELECT * FROM ({{parts/finite_bars}}) WHERE symbol IS NOT NULL AND volume IS NOT NULL
),
fences AS (
    SELECT symbol, bar_date, {{parts/fence_measures}}
    FROM (SELECT symbol, bar_date, volume AS price FROM bars)
    GROUP BY symbol, bar_date
)
SELECT symbol, window_start, volume, trade_count, upper_fence
FROM bars
JOIN fences USING (symbol, bar_date)
WHERE volume > upper_fence
