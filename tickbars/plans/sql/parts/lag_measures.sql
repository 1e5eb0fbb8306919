avg(lag_ms) AS avg_lag_ms,
list(lag_ms ORDER BY lag_ms)[(50 * count(lag_ms) + 99) // 100] AS p50_lag_ms,
list(lag_ms ORDER BY lag_ms)[(95 * count(lag_ms) + 99) // 100] AS p95_lag_ms,
list(lag_ms ORDER BY lag_ms)[(99 * count(lag_ms) + 99) // 100] AS p99_lag_ms
