SELECT * EXCLUDE (message_id) FROM ({{feed_trades}})
