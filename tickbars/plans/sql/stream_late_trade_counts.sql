WITH trades AS ({{parts/hourly_batches}})
SELECT batch_id, window_start, count(*) AS late_trades
FROM trades
WHERE dropped
GROUP BY batch_id, window_start
