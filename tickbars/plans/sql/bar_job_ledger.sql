WITH trades AS MATERIALIZED ({{parts/hourly_batches}}),
batches AS (
    SELECT
        make_timestamp(epoch_us(arrived_at) // 3600000000 * 3600000000) AS arrival_hour,
        row_number() OVER (ORDER BY arrival_hour) - 1 AS batch_id,
        count(*) AS records
    FROM topic_records
    GROUP BY arrival_hour
),
intake AS (
    SELECT
        batch_id,
        count(*) AS kept,
        count(*) FILTER (dropped) AS late_trades,
        count(DISTINCT (symbol, window_start)) FILTER (NOT dropped) AS items_written,
        max(trade_time) AS front_ms
    FROM trades
    GROUP BY batch_id
),
archived AS (
    SELECT closed_by AS batch_id, count(DISTINCT (symbol, window_start)) AS bars, count(*) AS trades
    FROM (
        SELECT
            *,
            (SELECT min(batch_id) FROM intake WHERE intake.front_ms >= epoch_ms(window_start) + 90000)
                AS closed_by
        FROM trades
        WHERE NOT dropped
    )
    GROUP BY closed_by
)
SELECT
    arrival_hour,
    records,
    records - coalesce(kept, 0) AS quarantined,
    coalesce(intake.late_trades, 0) AS late_trades,
    coalesce(items_written, 0) AS items_written,
    coalesce(bars, 0) AS bars_archived,
    coalesce(archived.trades, 0) AS trades_archived,
    sum(coalesce(kept - intake.late_trades, 0) - coalesce(archived.trades, 0))
        OVER (ORDER BY batch_id)::BIGINT AS trades_open
FROM batches
LEFT JOIN intake USING (batch_id)
LEFT JOIN archived USING (batch_id)
