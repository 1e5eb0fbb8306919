WITH first_run AS (
    SELECT max(trade_time) AS front_ms
    FROM ({{parts/decoded_topic}})
    WHERE {{parts/is_usable}} AND arrived_at < TIMESTAMPTZ '2025-03-12 00:00:30+00'
),
backfill AS (
    WITH trades AS (SELECT * FROM captured_trades WHERE {{parts/is_usable}})
    SELECT * EXCLUDE (window_end, avg_price)
    FROM ({{parts/minute_bars}})
    WHERE epoch_ms(window_end) + 30000 <= (SELECT front_ms FROM first_run)
)
SELECT * FROM ({{topic_bars_restart}}) ANTI JOIN backfill USING (symbol, window_start)
UNION ALL
SELECT * FROM backfill
