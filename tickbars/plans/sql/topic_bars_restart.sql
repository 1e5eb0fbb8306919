WITH kept AS (
    SELECT *, arrived_at < TIMESTAMPTZ '2025-03-12 00:00:30+00' AS before_stop
    FROM ({{parts/decoded_topic}})
    WHERE {{parts/is_usable}}
),
trades AS (
    SELECT *
    FROM kept
    WHERE before_stop
        OR trade_time - trade_time % 60000 + 90000
            > (SELECT coalesce(max(trade_time), 0) FROM kept WHERE before_stop)
)
SELECT * EXCLUDE (window_end, avg_price) FROM ({{parts/final_bars}})
