SELECT symbol, {{parts/quality_measures}}
FROM ({{parts/finite_trades}})
LEFT JOIN ({{parts/price_fences}}) USING (symbol)
GROUP BY symbol
