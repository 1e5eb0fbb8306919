WITH bars AS ({{parts/finite_bars}})
SELECT symbol, window_start, 'no_symbol' AS rule_name FROM bars WHERE symbol IS NULL
UNION ALL
SELECT symbol, window_start AT TIME ZONE 'UTC', 'repeated'
FROM archived_bars
GROUP BY symbol, window_start
HAVING count(*) > 1
UNION ALL
SELECT symbol, window_start, 'missing_value'
FROM bars
WHERE open + high + low + close + volume + avg_price IS NULL OR (vwap IS NULL AND volume <> 0)
UNION ALL
SELECT symbol, window_start, 'non_positive_price' FROM bars WHERE low <= 0
UNION ALL
SELECT symbol, window_start, 'negative_volume' FROM bars WHERE volume < 0
UNION ALL
SELECT DISTINCT symbol, window_start, 'outside_range'
FROM (SELECT *, unnest([open, close, vwap, avg_price]) AS price FROM bars)
WHERE price < low - 1e-9 * abs(low) OR price > high + 1e-9 * abs(high)
