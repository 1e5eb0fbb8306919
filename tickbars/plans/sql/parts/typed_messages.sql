SELECT *, doc ->> '$.type' AS message_type
FROM (
    SELECT *, {{parts/whole_object}} AS doc
    FROM (SELECT *, message_text AS text FROM feed_messages)
)
