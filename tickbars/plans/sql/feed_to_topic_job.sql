SELECT symbol AS record_key, * EXCLUDE (message_id, capture_time)
FROM ({{feed_trades}})
WHERE message_id IN (
    SELECT message_id FROM ({{parts/normalised_messages}}) JOIN watchlist USING (product_id)
)
