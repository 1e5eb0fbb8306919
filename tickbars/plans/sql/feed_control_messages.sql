SELECT
    message_id,
    connection_id,
    received_at AT TIME ZONE 'UTC' AS received_at,
    message_type,
    message_text[:200] AS excerpt
FROM ({{parts/typed_messages}})
WHERE message_type IN ('subscriptions', 'error')
