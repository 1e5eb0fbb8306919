count(*) AS records,
count(*) FILTER (
    symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
    AND trade_time IS NOT NULL AND buyer_maker IS NOT NULL AND trade_id IS NOT NULL
) / nullif(count(*), 0) AS complete_rate,
count(DISTINCT (symbol, trade_id)) / nullif(count(*), 0) AS unique_rate,
1 - count(*) FILTER (price < lower_fence OR price > upper_fence) / nullif(count(*), 0)
    AS outlier_free_rate,
40 + 30 * unique_rate + 30 * outlier_free_rate AS score,
40 * complete_rate + 30 * unique_rate + 30 * outlier_free_rate AS measured_score
