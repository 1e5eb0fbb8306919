WITH trades AS (
    SELECT
        symbol,
        trade_id,
        count(*) AS copies,
        count(DISTINCT (price, quantity, trade_time, buyer_maker)) AS versions
    FROM ({{parts/finite_trades}})
    GROUP BY symbol, trade_id
)
SELECT
    symbol,
    sum(copies)::BIGINT AS records,
    count(*) AS unique_trades,
    records - unique_trades AS duplicates,
    100 * duplicates / records AS duplicate_pct,
    max(copies) AS most_copies,
    count(*) FILTER (trade_id IS NOT NULL AND versions > 1) AS conflicting_trades
FROM trades
GROUP BY symbol
