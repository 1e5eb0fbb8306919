WITH trades AS ({{feed_trades}})
{{parts/minute_bars}}
