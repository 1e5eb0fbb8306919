SELECT
    topic,
    partition_no,
    record_offset + 1 AS first_missing_offset,
    lead(record_offset) OVER offsets - 1 AS last_missing_offset,
    last_missing_offset - record_offset AS missing_records,
    arrived_at AT TIME ZONE 'UTC' AS before_at,
    lead(arrived_at) OVER offsets AT TIME ZONE 'UTC' AS after_at
FROM topic_records
WINDOW offsets AS (PARTITION BY topic, partition_no ORDER BY record_offset)
QUALIFY missing_records > 0
