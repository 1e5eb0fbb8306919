SELECT
    symbol,
    row_number() OVER (ORDER BY symbol) AS sort_no,
    regexp_replace(symbol, 'USD', '') AS label,
    entry_no IS NOT NULL AS listed,
    entry_no,
    coalesce(traded.records, 0) AS records
FROM (
    SELECT symbol, count(*) AS records FROM captured_trades WHERE symbol IS NOT NULL GROUP BY symbol
) AS traded
FULL JOIN ({{parts/listed_symbols}}) USING (symbol)
