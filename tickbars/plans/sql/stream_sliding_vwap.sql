WITH trades AS (SELECT * FROM ({{parts/decoded_topic}}) WHERE {{parts/is_usable}})
SELECT
    symbol,
    date_trunc('minute', epoch_ms(trade_time)) - to_minutes(minutes_back) AS window_start,
    window_start + INTERVAL 5 MINUTES AS window_end,
    count(*) AS trade_count,
    sum(quantity) AS volume,
    sum(price * quantity) / nullif(sum(quantity), 0) AS vwap
FROM (SELECT *, unnest(range(5)) AS minutes_back FROM trades)
WHERE epoch_ms(window_end) <= (SELECT max(trade_time) - 30000 FROM trades)
GROUP BY symbol, window_start
