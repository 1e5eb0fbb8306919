WITH delivered AS (
    SELECT symbol, trade_id, trade_time, price, quantity FROM ({{parts/decoded_topic}})
    UNION
    SELECT symbol, trade_id, trade_time, price, quantity FROM ({{parts/decoded_shards}})
),
trades AS (SELECT * FROM delivered WHERE {{parts/is_usable}})
{{parts/final_bars}}
