WITH trades AS (SELECT * FROM ({{parts/decoded_topic}}) WHERE {{parts/is_usable}})
{{parts/minute_bars}}
