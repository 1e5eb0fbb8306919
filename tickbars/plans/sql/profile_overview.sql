SELECT
    count(*) AS records,
    count(DISTINCT [symbol]) AS symbols,
    min(trade_time) AS earliest_ms,
    max(trade_time) AS latest_ms,
    (latest_ms - earliest_ms) / 1000 AS span_seconds,
    (latest_ms - earliest_ms) / 60000 AS span_minutes
FROM captured_trades
