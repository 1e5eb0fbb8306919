WITH arrivals AS (
    SELECT *, epoch_us(arrived_at) // 60000000 AS arrival_minute
    FROM ({{parts/decoded_topic}})
    WHERE {{parts/is_usable}}
),
fronts AS (
    SELECT
        arrival_minute,
        max(max(trade_time))
            OVER (ORDER BY arrival_minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS front_ms
    FROM arrivals
    GROUP BY arrival_minute
)
SELECT
    *,
    date_trunc('minute', epoch_ms(trade_time)) AS window_start,
    front_ms - (epoch_ms(window_start) + 60000) AS overdue_ms
FROM arrivals
JOIN fronts USING (arrival_minute)
