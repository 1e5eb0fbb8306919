symbol IS NOT NULL AND trade_time IS NOT NULL AND isfinite(price) AND isfinite(quantity)
