SELECT
    symbol,
    field_name,
    count(*) AS value_count,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS avg_value,
    stddev_samp(value) AS stddev_value,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75,
    quantile_cont(value, 0.95) AS p95,
    quantile_cont(value, 0.99) AS p99
FROM (
    SELECT symbol, unnest(['price', 'quantity']) AS field_name, unnest([price, quantity]) AS value
    FROM captured_trades
)
WHERE symbol IS NOT NULL AND isfinite(value)
GROUP BY symbol, field_name
