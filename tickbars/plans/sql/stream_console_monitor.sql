SELECT 0::BIGINT AS batch_id, * FROM ({{parts/topic_bars}})
