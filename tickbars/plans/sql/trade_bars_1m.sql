WITH trades AS (SELECT * FROM ({{parts/finite_trades}}) WHERE trade_time IS NOT NULL)
{{parts/minute_bars}}
