WITH firsts AS (
    SELECT *
    FROM captured_trades
    WHERE {{parts/is_usable}} AND trade_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_id ORDER BY capture_time NULLS LAST, trade_time, price, quantity
    ) = 1
),
fences AS (SELECT symbol, {{parts/fence_measures}} FROM firsts GROUP BY symbol),
trades AS (
    SELECT * FROM firsts JOIN fences USING (symbol) WHERE price BETWEEN lower_fence AND upper_fence
)
{{parts/minute_bars}}
