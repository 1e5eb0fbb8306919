SELECT replace(product_id, '-', '') AS symbol, min(entry_no) AS entry_no FROM watchlist GROUP BY 1
