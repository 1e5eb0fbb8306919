WITH trades AS (SELECT * FROM ({{parts/decoded_shards}}) WHERE {{parts/is_usable}})
{{parts/minute_bars}}
