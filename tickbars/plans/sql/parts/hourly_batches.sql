WITH arrivals AS (
    SELECT *, dense_rank() OVER (ORDER BY epoch_us(arrived_at) // 3600000000) - 1 AS batch_id
    FROM ({{parts/decoded_topic}})
),
-- A batch turns away the trades of the minutes that the batches before it have closed.
fronts AS (
    SELECT
        batch_id,
        max(max(trade_time) FILTER ({{parts/is_usable}}))
            OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front_ms
    FROM arrivals
    GROUP BY batch_id
)
SELECT
    *,
    date_trunc('minute', epoch_ms(trade_time)) AS window_start,
    coalesce(epoch_ms(window_start) + 90000 <= front_ms, false) AS dropped,
    epoch_ms(window_start) + 90000 <= max(trade_time) OVER () AS closed
FROM arrivals
JOIN fronts USING (batch_id)
WHERE {{parts/is_usable}}
