WITH paused AS (
    SELECT
        *,
        epoch_us(received_at)
            - lag(epoch_us(received_at)) OVER (PARTITION BY connection_id ORDER BY received_at)
            AS pause_us
    FROM ({{parts/typed_messages}})
)
SELECT
    connection_id,
    count(*) AS messages,
    count(*) FILTER (doc IS NULL) AS undecodable,
    count(*) FILTER (message_type = 'match') AS matches,
    count(*) FILTER (message_type = 'error') AS errors,
    min(received_at) AT TIME ZONE 'UTC' AS first_at,
    max(received_at) AT TIME ZONE 'UTC' AS last_at,
    max(pause_us) / 1000000 AS longest_silence_seconds
FROM paused
GROUP BY connection_id
