SELECT *, {{parts/trade_fields}}
FROM (
    SELECT *, {{parts/whole_object}} AS doc
    FROM (SELECT *, try(decode(payload)) AS text FROM shard_records)
)
