SELECT
    symbol,
    chart_range,
    regexp_replace(symbol, 'USD', '') AS label,
    row_number() OVER chart::INTEGER AS bar_no,
    window_start,
    window_start[12:16] AS time_label,
    close,
    vwap,
    volume,
    CASE WHEN close >= open THEN 'up' ELSE 'down' END AS direction,
    CASE WHEN open = 0 THEN 0 ELSE (close - open) / open * 100 END AS change_pct,
    lead(window_start) OVER chart IS NULL AS headline
FROM (SELECT *, unnest(['earliest', 'latest']) AS chart_range FROM ({{parts/served_items}}))
JOIN ({{parts/listed_symbols}}) USING (symbol)
WHERE CASE chart_range WHEN 'earliest' THEN from_first ELSE from_last END <= 60
WINDOW chart AS (PARTITION BY symbol, chart_range ORDER BY window_start)
