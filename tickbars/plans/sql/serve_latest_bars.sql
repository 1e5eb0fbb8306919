SELECT
    symbol,
    row_number() OVER (PARTITION BY symbol ORDER BY window_start)::INTEGER AS bar_no,
    * EXCLUDE (symbol, from_first, from_last)
FROM ({{parts/served_items}})
WHERE from_last <= 60
