WITH trades AS ({{parts/decoded_lines}}),
fences AS (
    SELECT symbol, {{parts/fence_measures}} FROM trades WHERE price IS NOT NULL GROUP BY symbol
)
SELECT
    count(*) AS records,
    count(DISTINCT [symbol]) AS symbols,
    (max(trade_time) - min(trade_time)) / 1000 AS span_seconds,
    count(*) - count(DISTINCT (symbol, trade_id)) AS duplicates,
    7 * count(*) - count(symbol) - count(price) - count(quantity) - count(trade_time)
        - count(buyer_maker) - count(trade_id) - count(capture_time) AS null_fields,
    count(*) FILTER (price < lower_fence OR price > upper_fence) AS outliers,
    {{parts/lag_measures}},
    100 - 30 * (duplicates + outliers) / nullif(records, 0) AS score
FROM (SELECT *, capture_time - trade_time AS lag_ms FROM trades)
LEFT JOIN fences USING (symbol)
