WITH trades AS (SELECT * FROM captured_trades WHERE {{parts/is_usable}}),
rebuilt AS ({{parts/minute_bars}}),
archive AS (SELECT * EXCLUDE (bar_date) FROM ({{parts/distinct_bars}}))
SELECT *, 'kept' AS origin FROM archive ANTI JOIN rebuilt USING (symbol, window_start)
UNION ALL
SELECT *, 'replaced' FROM rebuilt SEMI JOIN archive USING (symbol, window_start)
UNION ALL
SELECT *, 'inserted' FROM rebuilt ANTI JOIN archive USING (symbol, window_start)
