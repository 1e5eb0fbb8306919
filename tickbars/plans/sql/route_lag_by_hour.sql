WITH routes AS (
    SELECT 'topic' AS route, trade_time, arrived_at FROM ({{parts/decoded_topic}})
    UNION ALL
    SELECT 'shard', trade_time, arrived_at FROM ({{parts/decoded_shards}})
)
SELECT
    route,
    date_trunc('hour', epoch_ms(trade_time)) AS hour_start,
    count(*) AS records,
    {{parts/lag_measures}},
    max(lag_ms) AS max_lag_ms
FROM (SELECT *, epoch_us(arrived_at) // 1000 - trade_time AS lag_ms FROM routes)
WHERE trade_time IS NOT NULL
GROUP BY route, hour_start
