WITH topic AS (
    SELECT
        symbol,
        trade_id,
        count(*) AS copies,
        list_sort(list(DISTINCT (price, quantity, trade_time, buyer_maker))) AS versions
    FROM ({{parts/decoded_topic}})
    GROUP BY symbol, trade_id
),
shard AS (
    SELECT
        symbol,
        trade_id,
        count(*) AS copies,
        list_sort(list(DISTINCT (price, quantity, trade_time, buyer_maker))) AS versions
    FROM ({{parts/decoded_shards}})
    GROUP BY symbol, trade_id
)
SELECT
    symbol,
    trade_id,
    CASE
        WHEN shard.copies IS NULL THEN 'only_topic'
        WHEN topic.copies IS NULL THEN 'only_shard'
        ELSE 'differs'
    END AS status,
    coalesce(topic.copies, 0) AS topic_copies,
    coalesce(shard.copies, 0) AS shard_copies
FROM topic
FULL JOIN shard USING (symbol, trade_id)
WHERE symbol IS NOT NULL AND trade_id IS NOT NULL AND topic.versions IS DISTINCT FROM shard.versions
