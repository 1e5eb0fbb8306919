SELECT item.*
FROM ({{parts/archived_items}}) AS item
WHERE NOT EXISTS (
    SELECT 1
    FROM stored_bars AS held
    WHERE held.symbol = item.symbol
        AND held.window_start = item.window_start
        AND held.trade_count >= item.trade_count
)
